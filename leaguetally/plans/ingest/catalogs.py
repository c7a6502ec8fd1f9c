"""Question catalogs: the templates from which organisers fill in their answer keys."""

from pyspark.sql import DataFrame, SparkSession

from leaguetally.operators.catalog import build_catalog
from leaguetally.sources.form_exports import parse_export_question_headers
from leaguetally.sources.hosted import read_catalog
from leaguetally.sources.tables import read_table
from leaguetally.storage.league_folders import LeagueFolders
from leaguetally.storage.scratch import materialise, new_scratch_path


def question_catalog(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Number the hosted forms' questions, parse their points, and write each league's template."""
    catalog = read_catalog(spark, data_dir)
    LeagueFolders(spark, storage or new_scratch_path(spark)).write_templates(catalog)
    return catalog.drop("position", "is_grid")


def export_question_catalog(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Build and write each file-based league's template from its export header, with any number of columns."""
    catalog = materialise(
        build_catalog(
            parse_export_question_headers(read_table(spark, data_dir, "form_exports"))
        )
    )
    LeagueFolders(spark, storage or new_scratch_path(spark)).write_templates(catalog)
    return catalog
