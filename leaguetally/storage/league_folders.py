"""Per-league storage layout for the files that organisers work with::

leagues/7/responses.csv                              form export
leagues/7/answer_key.xlsx                            single answer key, edited in place each week
leagues/7/answer_key_3.xlsx                          or one answer key per week
leagues/7/answer_key_3_2024-03-18T09-15-00_52.xlsx   weekly key with UTC save time and workbook id
leagues/7/questions.csv                              question template
leagues/7/scored_detail.csv                          latest grading result for every answer
leagues/7/results.csv                                published results
leagues/7/archive/results_2024-03-18_week2.csv       archived results
"""

import re
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    translate,
)

from leaguetally.operators.joins import repartition_across_cores
from leaguetally.operators.reports import result_order, format_template_lines
from leaguetally.storage.csv_pieces import read_csv_splits
from leaguetally.storage.files import (
    pack_lines,
    write_files,
    write_lines,
    write_whole_files,
)
from leaguetally.storage.listing import list_files, list_folders, with_content
from leaguetally.storage.scratch import materialise

LEAGUES = "leagues"
ARCHIVE = "archive"


@dataclass(frozen=True)
class FileNames:
    """File and table names. The last two are cross-league tables stored alongside the league folders."""

    form_export: str = "responses.csv"
    answer_key_prefix: str = "answer_key_"
    answer_key: str = "answer_key.xlsx"
    template: str = "questions.csv"
    detail: str = "scored_detail.csv"
    results: str = "results.csv"
    long_responses: str = "long_responses"
    scored_detail: str = "scored_detail"

    def __post_init__(self) -> None:
        names = astuple(self)
        if len(set(names)) < len(names) or not all(
            re.fullmatch(r"[^/._][^/]*", name) for name in names
        ):
            raise ValueError(
                "names must differ, hold no slash, and start with neither a dot nor an underscore"
            )


def archive_path(file_name: Column, *suffixes: Column) -> Column:
    """Build ``archive/<stem>_<suffix>.csv``, where the stem is the file name up to its first dot."""
    name = concat_ws(
        "_",
        substring_index(file_name, ".", 1),
        *(suffix.cast("string") for suffix in suffixes),
    )
    return concat(lit(f"{ARCHIVE}/"), name, lit(".csv"))


def _league_file_path(file_name: Column | str) -> Column:
    return concat(col("league_id").cast("string"), lit("/"), lit(file_name)).alias(
        "path"
    )


def _with_league_and_file_name(files: DataFrame) -> DataFrame:
    parts = split("path", "/", 2)
    return files.withColumns(
        {"league_id": parts[0].cast("bigint"), "file_name": parts[1]}
    )


@dataclass(frozen=True)
class LeagueListing:
    """Point-in-time listing of the league folders. File contents are read on demand."""

    files: DataFrame
    root: str
    names: FileNames

    def without(self, leagues: DataFrame) -> "LeagueListing":
        """Return a listing that excludes the given leagues."""
        return replace(self, files=self.files.join(leagues, "league_id", "left_anti"))

    def texts(self, name: str | None = None) -> DataFrame:
        """Read files with `read_csv_splits`, optionally filtered by name, adding ``league_id`` and ``file_name``."""
        files = (
            self.files if name is None else self.files.filter(col("file_name") == name)
        )
        return _with_league_and_file_name(read_csv_splits(files, self.root)).drop(
            "path"
        )

    def form_exports(self) -> DataFrame:
        """Read each league's form export."""
        return self.texts(self.names.form_export)

    def templates(self) -> DataFrame:
        """Read each league's question template."""
        return self.texts(self.names.template)

    def results(self) -> DataFrame:
        """Read each league's published results."""
        return self.texts(self.names.results)

    def saves(self) -> DataFrame:
        """List the answer key workbooks without reading them.

        A workbook edited in place has a null ``week``. If the file name has no timestamp, ``saved_at``
        falls back to the modification time.
        """
        pattern = rf"\A{re.escape(self.names.answer_key_prefix)}(-?[0-9]{{1,10}})(?:_([-.0-9T]+)_(-?[0-9]+))?\.xlsx\z"
        week, timestamp, workbook_id = (
            regexp_extract("file_name", pattern, group) for group in (1, 2, 3)
        )
        parsed_timestamp = regexp_replace(timestamp, "T(..)-(..)-", " $1:$2:").try_cast(
            "timestamp_ntz"
        )
        is_answer_key = week.try_cast("int").isNotNull() | (
            col("file_name") == self.names.answer_key
        )
        return self.files.filter(is_answer_key).select(
            coalesce(workbook_id.try_cast("bigint"), lit(-1)).alias("workbook_id"),
            "league_id",
            week.try_cast("int").alias("week"),
            coalesce(parsed_timestamp, "modified").alias("saved_at"),
            "path",
        )

    def workbooks(self, saves: DataFrame) -> DataFrame:
        """Load the workbook contents as ``xlsx_bytes`` for the given subset of `saves`."""
        return with_content(
            repartition_across_cores(saves, "path"), self.root
        ).withColumnRenamed("content", "xlsx_bytes")


@dataclass(frozen=True)
class LeagueFolders:
    """Reads and writes the files of all leagues in bulk."""

    spark: SparkSession
    storage: str
    names: FileNames = FileNames()

    @property
    def root(self) -> str:
        """The parent path of the league folders."""
        return f"{self.storage}/{LEAGUES}"

    def listing(self, subfolder: str | None = None) -> LeagueListing:
        """List the files in each league's folder or the given sub-folder, non-recursively, on the executors."""
        name = col("folder")
        leagues = list_folders(self.spark, self.root).filter(
            name.try_cast("bigint").cast("string") == name
        )
        folders = repartition_across_cores(
            leagues.select(concat_ws("/", name, lit(subfolder)).alias("folder")),
            "folder",
        )
        return LeagueListing(
            materialise(_with_league_and_file_name(list_files(folders, self.root))),
            self.root,
            self.names,
        )

    def write(self, files: DataFrame) -> int:
        """Write rows of ``league_id``, ``file_name`` and ``content`` as files, overwriting unless ``keep`` is true."""
        return write_files(
            files.select("*", _league_file_path(col("file_name"))), self.root
        )

    def write_templates(self, catalog: DataFrame) -> int:
        """Overwrite each league's question template."""
        lines = format_template_lines(catalog).withColumn(
            "content", concat("line", lit("\n"))
        )
        return write_files(
            lines.select("*", _league_file_path(self.names.template)),
            self.root,
            ["position"],
        )

    def write_details(self, headers: DataFrame, records: DataFrame) -> int:
        """Overwrite each league's scored detail. Lines are packed within partitions to avoid a global sort."""
        path = _league_file_path(self.names.detail)
        header = concat("line", lit("\n")).cast("binary")
        header_chunks = headers.select(
            path, lit(-1).alias("chunk"), header.alias("content")
        )
        record_chunks = pack_lines(
            records.sortWithinPartitions("league_id", "line").select(path, "line")
        )
        return write_files(
            header_chunks.unionByName(record_chunks, allowMissingColumns=True),
            self.root,
            ["chunk"],
        )

    def write_results(self, lines: DataFrame, archives: DataFrame | None = None) -> int:
        """Overwrite each league's published results, first copying them to its ``archive`` path if they change.

        If ``lines`` has a ``file_name`` column, each line is written to that file instead.
        """
        name = col("file_name") if "file_name" in lines.columns else self.names.results
        if archives is not None:
            archives = archives.select(
                _league_file_path(self.names.results),
                _league_file_path(col("archive")).alias("archive"),
            )
        return write_lines(
            lines.select("*", _league_file_path(name)),
            self.root,
            result_order(),
            archives,
        )

    def write_sorted_results(self, lines: DataFrame) -> int:
        """Overwrite each league's published results with pre-sorted lines."""
        return write_files(
            pack_lines(lines.select(_league_file_path(self.names.results), "line")),
            self.root,
            ["chunk"],
        )

    def unpack(
        self,
        exports: DataFrame | None = None,
        workbooks: DataFrame | None = None,
        results: DataFrame | None = None,
    ) -> int:
        """Write the uploads in the three file tables to the league folders, byte for byte.

        Uploaded results only seed a league: they never overwrite its existing results.
        """
        timestamp = translate(col("saved_at").cast("string"), " :", "T-")
        workbook_stem = concat(
            lit(self.names.answer_key_prefix),
            concat_ws("_", "week", timestamp, "workbook_id"),
        )
        uploads = [
            (exports, lit(self.names.form_export), "csv_text", False),
            (workbooks, concat(workbook_stem, lit(".xlsx")), "xlsx_bytes", False),
            (results, lit(self.names.results), "csv_text", True),
        ]
        schema = "league_id bigint, file_name string, content binary, keep boolean"
        files = self.spark.createDataFrame([], schema).limit(0)
        for table, name, content_col, keep_existing in uploads:
            if table is not None:
                files = files.union(
                    table.select(
                        "league_id",
                        name,
                        col(content_col).cast("binary"),
                        lit(keep_existing),
                    )
                )
        return write_whole_files(
            files.select("*", _league_file_path(col("file_name"))), self.root
        )
