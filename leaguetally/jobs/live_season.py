"""Season job for file-based leagues that each edit a single answer key workbook in place.

A request for a week is graded against the workbook's contents at request time. It is accepted if the
workbook is readable and has answer key rows, and the week is the first or follows a processed week. Results
are rendered from a history table, so reprocessing an earlier week overwrites only that week's standings.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
)

from leaguetally.form import (
    LEAGUE_WEEK,
    RULING_COLUMNS,
    TEAM_WEEK,
    TWO_STATEMENTS,
    SplitRule,
)
from leaguetally.functions.times import local_date
from leaguetally.jobs.saved_forms import SavedForms
from leaguetally.jobs.weeks import check_week
from leaguetally.operators.grading import (
    BUCKETED_JOIN_SETTINGS,
    grade_responses,
    build_grading_sheet,
)
from leaguetally.operators.history import with_movement
from leaguetally.operators.joins import join_group_summary, filter_likely_matches
from leaguetally.operators.ranking import first_per_group
from leaguetally.operators.reports import format_season_lines
from leaguetally.operators.standings import (
    STANDINGS_SCHEMA,
    rank_teams,
    sum_detail_scores,
)
from leaguetally.session import settings_unless_set
from leaguetally.sources.tables import read_table
from leaguetally.sources.workbooks import Workbooks, open_workbooks
from leaguetally.storage.league_folders import (
    FileNames,
    LeagueFolders,
    LeagueListing,
    archive_path,
)
from leaguetally.storage.scratch import materialise, new_scratch_path
from leaguetally.storage.slices import SliceTable

SAVE_KEY = ["league_id", "workbook_id"]
REQUEST_COLUMNS = ["league_id", "week", "run_id", "requested_at", "workbook_id"]


@dataclass(frozen=True)
class LiveSeason:
    """Processes requests for all leagues in a storage folder. History is committed last, so interruptions lose no data."""

    spark: SparkSession
    storage: str
    names: FileNames = FileNames()
    rule: SplitRule = TWO_STATEMENTS

    @property
    def folders(self) -> LeagueFolders:
        """The league folders under the storage path."""
        return LeagueFolders(self.spark, self.storage, self.names)

    @property
    def forms(self) -> SavedForms:
        """The stored form responses."""
        return SavedForms(self.folders, self.rule)

    @property
    def history(self) -> SliceTable:
        """The standings for every processed week, with the request that last updated each week."""
        schema = f"{STANDINGS_SCHEMA}, run_id bigint, requested_at timestamp_ntz, workbook_id bigint"
        return SliceTable(
            self.spark, f"{self.storage}/live_history", schema, LEAGUE_WEEK
        )

    def run_week(self, week: int, now: datetime | None = None) -> DataFrame:
        """Request a week for every league and return the requests that were processed."""
        check_week(week)
        now = (now or datetime.now(UTC)).astimezone(UTC).replace(tzinfo=None)
        request_values = {
            "week": lit(week),
            "run_id": lit(int(f"{now:%H%M%S}")).cast("bigint"),
            "requested_at": lit(now.isoformat()).cast("timestamp_ntz"),
        }
        listing = self.folders.listing()
        return self.run(
            listing.saves().filter(col("week").isNull()).withColumns(request_values),
            listing,
        )

    def run(
        self, requests: DataFrame, listing: LeagueListing | None = None
    ) -> DataFrame:
        """Process requests against the workbook in each league's folder and return those accepted.

        ``requests`` must contain `REQUEST_COLUMNS` and at most one row per league.
        """
        listing = listing or self.folders.listing()
        self.forms.save(listing, under_way=self.history.read())
        live_saves = (
            listing.saves()
            .filter(col("week").isNull())
            .select("league_id", "saved_at", "path")
        )
        workbooks = open_workbooks(
            listing.workbooks(
                live_saves.join(requests.select(REQUEST_COLUMNS), "league_id")
            ),
            in_place=True,
        )
        accepted = self.accept(requests, workbooks)
        self.serve(accepted, workbooks)
        return accepted.select(REQUEST_COLUMNS)

    def accept(self, requests: DataFrame, workbooks: Workbooks) -> DataFrame:
        """Return valid requests that are newer than their league's history, numbered per league in ``turn``."""
        sort_key = struct("requested_at", "run_id")
        watermarks = (
            self.history.read()
            .groupBy("league_id")
            .agg(F.max("week").alias("reached"), F.max(sort_key).alias("done"))
        )
        eligible = (
            requests.select(REQUEST_COLUMNS)
            .join(workbooks.filled_saves(), SAVE_KEY, "left_semi")
            .join(self.forms.questions(), "league_id", "left_semi")
            .join(watermarks, "league_id", "left")
            .filter(
                (col("week") >= 1) & (col("done").isNull() | (sort_key > col("done")))
            )
            .select(*REQUEST_COLUMNS, "reached")
        )
        ordered = eligible.repartition("league_id").sortWithinPartitions(
            "league_id", sort_key
        )
        row_number = F.row_number().over(
            Window.partitionBy("league_id").orderBy(sort_key)
        )
        return materialise(
            ordered.mapInArrow(_drop_week_skipping_requests, eligible.schema).select(
                *REQUEST_COLUMNS, row_number.alias("turn")
            )
        )

    def serve(
        self, requests: DataFrame, workbooks: Workbooks, with_detail: bool = True
    ) -> None:
        """Process any number of accepted requests per league, producing the same files as sequential processing.

        All requests are graded in one pass. Results superseded within the batch are written directly to the archive.
        The scored detail is never archived, so it can be skipped if a subsequent request will write it.
        """
        if requests.isEmpty():
            return
        requests = materialise(self._with_files(requests))
        key_lines = _get_requested_lines(requests, workbooks)
        if with_detail:
            key_lines = materialise(key_lines)
            self._write_detail(
                key_lines.join(
                    requests.filter(col("turn") == col("turns")), SAVE_KEY, "left_semi"
                )
            )
        standings = self._standings(requests, key_lines).unionByName(
            self._earlier(requests), allowMissingColumns=True
        )
        with settings_unless_set(self.spark, BUCKETED_JOIN_SETTINGS):
            standings = materialise(standings)
        self._publish(requests, standings)
        self.history.replace(
            standings.filter(
                col("turn").isNotNull() & (col("file_name") == self.names.results)
            )
        )

    def publish_detail(self, requests: DataFrame, workbooks: Workbooks) -> None:
        """Write the scored detail for each league's latest request in a batch processed with ``with_detail=False``."""
        if not requests.isEmpty():
            latest_requests = first_per_group(requests, ["league_id"], desc("turn"))
            self._write_detail(
                materialise(_get_requested_lines(latest_requests, workbooks))
            )

    def _write_detail(self, key_lines: DataFrame) -> None:
        grading = self.forms.grade(key_lines)
        with settings_unless_set(self.spark, BUCKETED_JOIN_SETTINGS):
            self.forms.publish_detail(grading)

    def _with_files(self, requests: DataFrame) -> DataFrame:
        """Add output paths and a validity range to each request.

        ``archive`` is the path for the previous results, ``file_name`` is the final path for the request's own
        results, and ``stands_until`` is the last ``turn`` at which its standings are still current.
        """
        league_window = Window.partitionBy("league_id")
        results_file = lit(self.names.results)
        run_label = concat(lit("run"), col("run_id").cast("string"))
        archive_file = archive_path(
            results_file, local_date(col("requested_at")), run_label
        )
        max_turn = F.max("turn").over(league_window)
        superseded_at = lead("turn").over(
            Window.partitionBy(*LEAGUE_WEEK).orderBy("turn")
        )
        return requests.select(
            "*",
            archive_file.alias("archive"),
            coalesce(
                lead(archive_file).over(league_window.orderBy("turn")), results_file
            ).alias("file_name"),
            max_turn.alias("turns"),
            coalesce(superseded_at - 1, max_turn).alias("stands_until"),
        )

    def _standings(self, requests: DataFrame, key_lines: DataFrame) -> DataFrame:
        """Compute each request's standings, repeated for every ``file_name`` that includes them.

        Each workbook version is graded once for all its requests. Weeks may repeat, so ``workbook_id`` is
        aliased as ``week`` during grading.
        """
        keys = materialise(
            key_lines.select(
                "league_id",
                col("workbook_id").alias("week"),
                "question_number",
                *RULING_COLUMNS,
            )
        )
        responses = filter_likely_matches(
            self.forms.responses.read().drop("answer_part"), keys, ["league_id"]
        )
        detail = grade_responses(
            responses, materialise(build_grading_sheet(keys, self.forms.questions()))
        )
        ranked = rank_teams(sum_detail_scores(detail)).withColumnRenamed(
            "week", "workbook_id"
        )
        request_turns = requests.select(
            *REQUEST_COLUMNS, explode(sequence("turn", "stands_until")).alias("turn")
        )
        request_files = request_turns.join(
            requests.select("league_id", "turn", "file_name"), ["league_id", "turn"]
        )
        return join_group_summary(ranked, request_files, SAVE_KEY)

    def _earlier(self, requests: DataFrame) -> DataFrame:
        """Return the stored standings, repeated for every ``file_name`` rendered before their week is reprocessed."""
        processed_weeks = collect_set("week").over(
            Window.partitionBy("league_id").orderBy("turn")
        )
        files = requests.select(
            "league_id", "file_name", processed_weeks.alias("served")
        )
        history_by_file = join_group_summary(
            self.history.read().select(*TEAM_WEEK, "rank", "score"),
            files,
            ["league_id"],
            "inner",
        )
        return history_by_file.filter(~array_contains("served", col("week"))).drop(
            "served"
        )

    def _publish(self, requests: DataFrame, standings: DataFrame) -> None:
        """Write a results snapshot as of each request, treating each file as a separate league when rendering."""
        first_requests = requests.filter(col("turn") == 1)
        snapshots = standings.withColumn("league_id", struct("league_id", "file_name"))
        lines = format_season_lines(
            snapshots, range(1, snapshots.agg(F.max("week")).first()[0] + 1)
        )
        self.folders.write_results(
            lines.select("league_id.*", "team", "pay_type", "rank", "line"),
            archives=first_requests,
        )


def _get_requested_lines(requests: DataFrame, workbooks: Workbooks) -> DataFrame:
    """Return the `full_lines` of the workbook versions referenced by the requests."""
    saves = workbooks.saves.join(requests, SAVE_KEY, "left_semi")
    return replace(
        workbooks, cells=filter_likely_matches(workbooks.cells, saves, SAVE_KEY)
    ).full_lines(saves)


def _drop_week_skipping_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop requests more than one week beyond the highest week their league has reached so far.

    The input must be sorted by league and request order.
    """
    league_id = max_week = None
    for batch in batches:
        keep_mask = []
        for request in batch.select(["league_id", "week", "reached"]).to_pylist():
            if request["league_id"] != league_id:
                league_id = request["league_id"]
                max_week = request["reached"] or 0
            keep_mask.append(request["week"] <= max_week + 1)
            max_week += request["week"] == max_week + 1
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def with_current_save(requests: DataFrame, saves: DataFrame) -> DataFrame:
    """As-of join each request to its league's latest ``workbook_id`` saved at or before it, or null if there is none."""
    save_events = saves.select(*SAVE_KEY, col("saved_at").alias("requested_at"))
    event_window = Window.partitionBy("league_id").orderBy(
        "requested_at", asc_nulls_last("workbook_id")
    )
    events = requests.unionByName(save_events, allowMissingColumns=True)
    return events.withColumn(
        "workbook_id", last("workbook_id", True).over(event_window)
    ).dropna(subset="run_id")


def live_workbook_season(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Replay uploaded workbook versions and logged requests into league folders, and return the resulting history.

    Earlier workbook versions exist only as uploads, so each league's backlog is processed from those in one batch.
    Its last request is then processed as a live request, using the workbook in its folder. The scored detail
    comes from the backlog only if that request is rejected.
    """
    season = LiveSeason(spark, storage or new_scratch_path(spark))
    saves = read_table(spark, data_dir, "key_workbooks")

    def overwrite_answer_keys(selected_saves: DataFrame) -> None:
        file_columns = {
            "file_name": lit(season.names.answer_key),
            "content": col("xlsx_bytes"),
        }
        season.folders.write(
            saves.join(selected_saves, SAVE_KEY, "left_semi").withColumns(file_columns)
        )

    season.folders.unpack(exports=read_table(spark, data_dir, "form_exports"))
    season.forms.save(season.folders.listing(), under_way=season.history.read())
    workbooks = open_workbooks(saves)
    accepted = season.accept(
        with_current_save(read_table(spark, data_dir, "run_requests"), saves), workbooks
    )
    accepted = accepted.withColumn(
        "last", col("turn") == F.max("turn").over(Window.partitionBy("league_id"))
    )

    backlog = accepted.filter(~col("last")).drop("last")
    season.serve(backlog, workbooks, with_detail=False)
    overwrite_answer_keys(accepted.filter("last"))
    processed = season.run(accepted.filter("last"))
    season.publish_detail(backlog.join(processed, "league_id", "left_anti"), workbooks)
    latest_workbook_id = max_by("workbook_id", struct("saved_at", "workbook_id")).alias(
        "workbook_id"
    )
    overwrite_answer_keys(saves.groupBy("league_id").agg(latest_workbook_id))
    return with_movement(season.history.read()).select(
        *TEAM_WEEK, "rank", "score", "movement", "run_id", "workbook_id"
    )
