"""Weekly job for file-based leagues: grade form exports against answer key workbooks and publish the results."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from leaguetally.form import TEAM, TEAM_WEEK, TWO_STATEMENTS, SplitRule
from leaguetally.jobs.saved_forms import Grading, SavedForms
from leaguetally.jobs.weeks import check_week, weekly_archives
from leaguetally.operators.grading import BUCKETED_JOIN_SETTINGS
from leaguetally.operators.reports import format_result_lines
from leaguetally.operators.standings import rank_teams, sum_detail_scores
from leaguetally.session import settings_unless_set, run_concurrently
from leaguetally.sources.results import (
    attach_published,
    parse_published_records,
    with_published_week,
)
from leaguetally.sources.tables import read_table
from leaguetally.sources.workbooks import open_workbooks
from leaguetally.storage.league_folders import FileNames, LeagueFolders, LeagueListing
from leaguetally.storage.scratch import materialise, new_scratch_path


@dataclass(frozen=True)
class FileLeagues:
    """Runs a week for all leagues in a storage folder in one batch, building on their published results.

    Leagues with no responses or no readable answer key are skipped. Results are archived before they
    change, and each file is replaced in full, so an interrupted run is safe to retry.
    """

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

    def run_week(self, week: int, today: date | None = None) -> DataFrame:
        """Grade and publish a week using its own answer key or one edited in place, and return the published rows.

        Rerunning a week overwrites that week's columns, and a week after a gap has no rank movement.
        Leagues that have already published a later week are skipped.
        """
        check_week(week)
        listing = self.folders.listing()
        published = _snapshot_results(listing)
        leagues_ahead = _get_latest_published_weeks(published).filter(
            col("published_week") > week
        )
        due_saves = (
            listing.saves()
            .fillna(week, ["week"])
            .filter(col("week") == week)
            .join(leagues_ahead, "league_id", "anti")
        )
        grading = self._grade(
            listing, due_saves, under_way=leagues_ahead if week == 1 else listing.files
        )
        return self._publish(grading, published, today)

    def run_next_week(
        self, start_new: bool = True, today: date | None = None
    ) -> DataFrame:
        """Run the week after each league's latest published week. With ``start_new``, run week 1 for new leagues.

        An answer key edited in place is treated as the next week's key once it is newer than the results file.
        """
        listing = self.folders.listing()
        published = _snapshot_results(listing)
        latest_weeks = _get_latest_published_weeks(published).dropna()
        result_mtimes = listing.files.filter(
            col("file_name") == self.names.results
        ).select("league_id", "modified")
        saves = listing.saves().join(
            latest_weeks.join(result_mtimes, "league_id"), "league_id", "left"
        )
        next_week = coalesce("published_week", lit(0 if start_new else None)) + 1
        is_due = coalesce(
            col("week") == next_week, col("saved_at") > col("modified"), lit(start_new)
        )
        due_saves = saves.filter(is_due).withColumn("week", next_week)
        return self._publish(
            self._grade(listing, due_saves, latest_weeks), published, today
        )

    def _grade(
        self, listing: LeagueListing, due_saves: DataFrame, under_way: DataFrame
    ) -> Grading:
        key_lines, _ = run_concurrently(
            self.spark,
            lambda: materialise(
                open_workbooks(listing.workbooks(due_saves), in_place=True).full_lines()
            ),
            lambda: self.forms.save(listing, under_way),
        )
        return self.forms.grade(key_lines)

    def _publish(
        self, grading: Grading, published: DataFrame, today: date | None
    ) -> DataFrame:
        """Publish the scored detail and results. Results are written last because they mark a league's week complete."""
        standings = rank_teams(sum_detail_scores(grading.detail))
        with settings_unless_set(self.spark, BUCKETED_JOIN_SETTINGS):
            report, _ = run_concurrently(
                self.spark,
                lambda: materialise(
                    attach_published(standings, parse_published_records(published))
                ),
                lambda: self.forms.publish_detail(grading),
            )
        archives = weekly_archives(
            _get_latest_published_weeks(published), self.names, today
        )
        self.folders.write_results(format_result_lines(report), archives)
        return report


def _snapshot_results(listing: LeagueListing) -> DataFrame:
    """Materialise the published results so a retried task never reads a file that this run has overwritten."""
    return materialise(with_published_week(listing.results()))


def _get_latest_published_weeks(results: DataFrame) -> DataFrame:
    return results.groupBy("league_id").agg(
        F.max("published_week").alias("published_week")
    )


def unpack_uploads(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    with_results: bool = True,
) -> FileLeagues:
    """Unpack the uploaded files into league folders and return a job configured to process them."""
    job = FileLeagues(spark, storage or new_scratch_path(spark))
    job.folders.unpack(
        exports=read_table(spark, data_dir, "form_exports"),
        workbooks=read_table(spark, data_dir, "key_workbooks"),
        results=read_table(spark, data_dir, "result_files") if with_results else None,
    )
    return job


def first_week_run(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Run week 1 on the uploaded exports and workbooks, and return each team's published standing."""
    report = unpack_uploads(spark, data_dir, storage, with_results=False).run_week(1)
    return report.select(*TEAM, "rank", "score")


def later_week_run(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Run the next week for leagues with uploaded or stored results, and return standings with rank movement."""
    return _select_history_columns(
        unpack_uploads(spark, data_dir, storage).run_next_week(start_new=False)
    )


def weekly_run(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Run the next week for every file-based league, starting new leagues at week 1."""
    return _select_history_columns(
        unpack_uploads(spark, data_dir, storage).run_next_week()
    )


def _select_history_columns(report: DataFrame) -> DataFrame:
    return report.select(
        *TEAM_WEEK, "rank", "movement", "score", "previous_rank", "previous_score"
    )
