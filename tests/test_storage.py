"""Test scratch directories, named file output and table writes."""

import random
import tracemalloc
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from leaguetally.operators.joins import repartition_across_cores, task_count
from leaguetally.storage import files, scratch
from leaguetally.storage.files import write_files, write_lines
from leaguetally.storage.folder import Folder
from leaguetally.storage.layouts import BUCKET_KEY, BucketedTable
from leaguetally.storage.league_folders import FileNames
from leaguetally.storage.parquet import save_table
from tests.helpers import assert_same_rows, stop

SCHEMA = "league string, score int"


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(spark)


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_write_lines_preserves_sort_order_across_partitions(
    spark, tmp_path, uncoalesced
):
    rows = [("big one/é.csv", number, f"line {number}") for number in range(25_000)] + [
        ("small.csv.gz", 0, "")
    ]
    random.Random(0).shuffle(rows)
    assert (
        write_lines(
            spark.createDataFrame(rows, ["path", "number", "line"]),
            str(tmp_path),
            ["number"],
        )
        == 2
    )
    assert (tmp_path / "big one/é.csv").read_text().splitlines() == [
        f"line {number}" for number in range(25_000)
    ]
    assert (tmp_path / "small.csv.gz").read_text() == "\n"
    assert len([path for path in tmp_path.rglob("*") if path.is_file()]) == 2


def test_file_write_is_atomic_on_task_failure(spark, tmp_path, monkeypatch):
    write_chunks = files._write_chunks

    def fail_on_first_attempt(chunks):
        for index, chunk in enumerate(chunks):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "seen when lost").write_text(
                    (tmp_path / "results.csv").read_text()
                )
                raise OSError("lost for the test")
            yield chunk

    monkeypatch.setattr(
        files,
        "_write_chunks",
        lambda root, chunks: write_chunks(root, fail_on_first_attempt(chunks)),
    )
    (tmp_path / "results.csv").write_text("old")
    chunks = spark.createDataFrame(
        [("results.csv", text) for text in "cab"], ["path", "content"]
    )
    assert write_files(chunks, str(tmp_path), ["content"]) == 1
    assert (tmp_path / "seen when lost").read_text() == "old"
    assert (tmp_path / "results.csv").read_text() == "abc"


def test_large_file_write_uses_bounded_memory(spark, tmp_path, monkeypatch):
    write_chunks = files._write_chunks

    def write_with_memory_check(root, chunks):
        tracemalloc.start()
        written = write_chunks(root, chunks)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < 20_000_000
        return written

    monkeypatch.setattr(files, "_write_chunks", write_with_memory_check)
    chunks = spark.range(100, 150).selectExpr(
        "'detail.csv' AS path", "id", "repeat(string(id), 300000) AS content"
    )
    assert write_files(chunks, str(tmp_path), ["id"]) == 1
    assert (tmp_path / "detail.csv").stat().st_size == 45_000_000


def test_replace_archives_only_changed_files_without_overwriting_archives(tmp_path):
    for content in (b"first", b"first", b"second", b"third", b"second", b"third"):
        Folder(tmp_path.as_uri()).replace("now.csv", [content], archive="old/then.csv")
    archived = {path.name: path.read_text() for path in (tmp_path / "old").iterdir()}
    assert archived == {
        "then.csv": "first",
        "then_2.csv": "second",
        "then_3.csv": "third",
    }


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="outside the storage folder"):
        write_files(
            spark.createDataFrame([("../stray", "x")], ["path", "content"]),
            str(tmp_path / "root"),
        )
    assert not (tmp_path / "stray").exists()


def test_save_table_overwrites_only_table_directories(spark, tmp_path):
    save_table(spark.range(5), str(tmp_path / "table"))
    assert save_table(spark.range(2), str(tmp_path / "table")).count() == 2
    with pytest.raises(FileExistsError):
        save_table(spark.range(2), str(tmp_path))


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "results.csv"])
def test_rejects_invalid_or_duplicate_file_names(name):
    with pytest.raises(ValueError, match="names must"):
        FileNames(scored_detail=name)


@pytest.mark.parametrize("dealt", [True, False])
def test_rows_are_bucketed_correctly_with_or_without_repartitioning(
    spark, tmp_path, dealt
):
    df = spark.range(0, 600, 1, 1).selectExpr(
        "id % 100 AS league_id", "int(id % 3) AS shard"
    )
    table = BucketedTable(spark, str(tmp_path / "table"), "league_id bigint")
    table.write(repartition_across_cores(df, *BUCKET_KEY) if dealt else df)
    assert len(list((tmp_path / "table").glob("part-*"))) == task_count(df)
    assert_same_rows(
        table.read().groupBy(*BUCKET_KEY).count(), df.groupBy(*BUCKET_KEY).count()
    )
