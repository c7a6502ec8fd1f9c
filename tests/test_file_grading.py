"""Grading file-based leagues keeps shuffle volume low and the data per task bounded."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from leaguetally.jobs.file_leagues import FileLeagues
from leaguetally.jobs.saved_forms import SavedForms
from leaguetally.operators import joins
from leaguetally.operators.grading import BUCKETED_JOIN_SETTINGS, grade_responses
from leaguetally.queries import QUERIES
from leaguetally.session import settings_unless_set
from leaguetally.storage.files import pack_lines
from leaguetally.storage.league_folders import LeagueFolders
from leaguetally.storage.scratch import materialise
from tests.helpers import SimulatedCrash, read_league_files, measure_shuffle


def test_large_league_spans_partitions_without_splitting_records(
    spark, monkeypatch, uncoalesced
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    join_key_exprs = "1L AS league_id", "concat('Q', id % 50) AS question_number"
    responses_df = spark.range(200_000).selectExpr(
        *join_key_exprs, "int(id / 50) AS record_no", "'Yes' AS answer"
    )
    scoring_exprs = (
        "1D AS points",
        "true AS included",
        "false AS multiple_answers",
        "'Yes' AS correct_answer",
    )
    answer_key_df = spark.range(50).selectExpr(*join_key_exprs, *scoring_exprs)
    with settings_unless_set(spark, BUCKETED_JOIN_SETTINGS):
        detail_df = grade_responses(
            materialise(responses_df), materialise(answer_key_df)
        )
        totals = (
            detail_df.withColumn("task", spark_partition_id())
            .groupBy("record_no", "task")
            .sum("score")
            .collect()
        )
    assert [score for *_, score in totals] == [50] * 4_000
    assert len({row.task for row in totals}) > 2


def test_pack_lines_compresses_content(spark):
    lines_df = spark.range(0, 5_000, 1, 1).selectExpr(
        "'detail.csv' AS path", "lpad(id, 200, 'key text ') AS line"
    )
    assert (
        pack_lines(lines_df).agg(F.sum(octet_length("content"))).first()[0]
        < 5_000 * 200 / 10
    )


@pytest.mark.parametrize("name", ["first_week_run", "weekly_run", "later_week_run"])
def test_weekly_run_shuffles_responses_by_league_not_by_question(
    spark, data_dir, monkeypatch, name
):
    plans = []

    def capture_plan(_, grading):
        plans.append(grading.detail._jdf.queryExecution().executedPlan().toString())
        raise SimulatedCrash

    monkeypatch.setattr(SavedForms, "publish_detail", capture_plan)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with pytest.raises(SimulatedCrash):
        QUERIES[name](spark, data_dir)
    shuffle_keys = re.findall(r"Exchange hashpartitioning\(([^)]*)", plans[0])
    assert shuffle_keys and not any("question_number" in key for key in shuffle_keys)


def test_answers_are_shuffled_as_one_row_per_record(spark):
    join_key_exprs = "1L AS league_id", "concat('Q', id % 50) AS question_number"
    responses_df = spark.range(20_000).selectExpr(
        *join_key_exprs, "int(id / 50) AS record_no", "'Yes' AS answer"
    )
    scoring_exprs = (
        "1D AS points",
        "true AS included",
        "false AS multiple_answers",
        "'Yes' AS correct_answer",
    )
    with settings_unless_set(spark, BUCKETED_JOIN_SETTINGS):
        detail_df = grade_responses(
            materialise(responses_df),
            materialise(spark.range(50).selectExpr(*join_key_exprs, *scoring_exprs)),
        )
        assert detail_df.agg(F.sum("score")).first()[0] == 20_000
        assert measure_shuffle(detail_df) < 1_000


def test_only_uploads_with_duplicate_paths_are_shuffled(spark, tmp_path, monkeypatch):
    text = "Team\n" * 2_000
    exports_df = spark.createDataFrame(
        [(n, text) for n in (*range(50), 7)], "league_id bigint, csv_text string"
    )
    dataframe_cls = type(exports_df)
    shuffle_bytes = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def capture_shuffle_bytes(df, *args):
        shuffle_bytes.append(measure_shuffle(df, "dataSize"))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", capture_shuffle_bytes)
    assert LeagueFolders(spark, str(tmp_path)).unpack(exports=exports_df) == 50
    assert read_league_files(tmp_path) == {
        f"{n}/responses.csv": text.encode() * (2 if n == 7 else 1) for n in range(50)
    }
    assert 0 < sum(shuffle_bytes) < 5 * len(text)


def test_weekly_run_parses_workbooks_without_shuffling_their_content(
    spark, tmp_path, monkeypatch
):
    # The workbook content is dummy data.
    content, shuffle_bytes = bytes(100_000), []
    (tmp_path / "leagues" / "7").mkdir(parents=True)
    (tmp_path / "leagues" / "7" / "answer_key_2.xlsx").write_bytes(content)

    def capture_shuffle_bytes(cells_df):
        shuffle_bytes.append(measure_shuffle(cells_df, "dataSize"))
        raise SimulatedCrash

    monkeypatch.setattr(
        "leaguetally.sources.workbooks.materialise", capture_shuffle_bytes
    )
    with pytest.raises(SimulatedCrash):
        FileLeagues(spark, str(tmp_path)).run_week(2)
    assert 0 < sum(shuffle_bytes) < len(content) / 10
