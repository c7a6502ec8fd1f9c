"""Persist the forms of file-based leagues in their first week and grade them against workbooks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, bool_or, col, xxhash64

from leaguetally.form import LEAGUE_QUESTION, TWO_STATEMENTS, SplitRule
from leaguetally.functions.csv_text import has_records
from leaguetally.operators.catalog import build_catalog
from leaguetally.operators.detail import (
    format_detail_headers,
    format_detail_records,
    build_detail_sheet,
)
from leaguetally.operators.grading import grade_responses
from leaguetally.operators.joins import filter_leagues
from leaguetally.operators.reshape import long_responses
from leaguetally.session import run_concurrently
from leaguetally.sources.form_exports import (
    parse_export_entries,
    parse_export_question_headers,
)
from leaguetally.sources.saved_responses import EXPORT_RESPONSES_SCHEMA
from leaguetally.storage.league_folders import LeagueFolders, LeagueListing
from leaguetally.storage.scratch import materialise
from leaguetally.storage.slices import SliceTable


@dataclass(frozen=True)
class Grading:
    """A ``sheet`` from `build_detail_sheet` and the scored ``detail`` of the answers graded against it."""

    sheet: DataFrame
    detail: DataFrame


@dataclass(frozen=True)
class SavedForms:
    """Persisted long-format responses and questions for the leagues in a storage folder."""

    folders: LeagueFolders
    rule: SplitRule = TWO_STATEMENTS

    @property
    def responses(self) -> SliceTable:
        """The table of saved long-format responses."""
        path = f"{self.folders.storage}/{self.folders.names.long_responses}"
        return SliceTable(
            self.folders.spark, path, EXPORT_RESPONSES_SCHEMA, ["league_id"]
        )

    @property
    def _forms(self) -> SliceTable:
        """The table of each league's saved questions and the hash of their source export."""
        schema = "league_id bigint, export_hash bigint, answered boolean, question_number string"
        return SliceTable(
            self.folders.spark, f"{self.responses.path}/forms", schema, ["league_id"]
        )

    def questions(self) -> DataFrame:
        """Return the questions of each league that has responses."""
        return self._forms.read().filter("answered").select(*LEAGUE_QUESTION).dropna()

    def save(self, listing: LeagueListing, under_way: DataFrame) -> None:
        """Write the template and save the long-format responses for each new or changed export.

        Previously saved leagues in ``under_way`` keep their original entries, and their exports are not read.
        """
        saved_hashes = self._forms.read().select("league_id", "export_hash").distinct()
        exports = materialise(
            listing.without(
                saved_hashes.join(under_way, "league_id", "left_semi")
            ).form_exports()
        )
        export_metadata = exports.groupBy("league_id").agg(
            bit_xor(xxhash64("start", "csv_text")).alias("export_hash"),
            bool_or(has_records(col("csv_text"))).alias("answered"),
        )
        changed_leagues = materialise(
            export_metadata.join(saved_hashes, saved_hashes.columns, "left_anti")
        )
        if changed_leagues.isEmpty():
            return
        exports = filter_leagues(exports, changed_leagues)
        catalog, _ = run_concurrently(
            self.folders.spark,
            lambda: self._publish_catalog(exports),
            lambda: self.responses.replace(
                long_responses(parse_export_entries(exports), self.rule),
                clear=changed_leagues,
            ),
        )
        self._forms.replace(changed_leagues.join(catalog, "league_id", "left"))

    def grade(self, key_lines: DataFrame) -> Grading:
        """Grade the saved responses against one workbook per league."""
        sheet = materialise(build_detail_sheet(key_lines, self.questions()))
        return Grading(sheet, grade_responses(self.responses.read(), sheet))

    def publish_detail(self, grading: Grading) -> None:
        """Overwrite the detail files of the graded leagues."""
        self.folders.write_details(
            format_detail_headers(grading.sheet), format_detail_records(grading.detail)
        )

    def _publish_catalog(self, exports: DataFrame) -> DataFrame:
        catalog = materialise(
            build_catalog(
                parse_export_question_headers(exports.filter(col("start") == 0))
            )
        )
        self.folders.write_templates(catalog)
        return catalog
