"""Parquet tables that are fully overwritten by a run and read by downstream steps."""

from pyspark.sql import DataFrame

from leaguetally.storage.paths import check_replaceable, mark_done

# Tables with one row per answer have long repeating patterns, which only compress well with large pages.
LONG_TABLE_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "200000"}


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and read it back to avoid recomputation downstream."""
    spark = df.sparkSession
    check_replaceable(spark, path)
    df.write.parquet(path, mode="overwrite")
    mark_done(spark, path)
    return spark.read.schema(df.schema).parquet(path)
