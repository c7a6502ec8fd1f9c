"""Parse records from CSV files supplied as rows of ``league_id`` and ``csv_text``.

A large file arrives as several splits, each with the header and a ``records_before`` offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, posexplode

from leaguetally.functions.csv_text import header_fields, split_fields, split_records
from leaguetally.operators.joins import repartition_across_cores

RECORDS_PER_RUN = 256


def parse_csv_records(files: DataFrame, *header_exprs: Column) -> DataFrame:
    """Return one row per data record, with a 1-based ``record_no`` and its ``fields``.

    ``header_exprs`` are expressions over the ``header`` array, evaluated once per file and
    repeated on its records. The task that reads a file only finds record boundaries; batches of records
    are then repartitioned across all tasks so that a very large file does not cause skew.
    """
    record_offset = (
        col("records_before") if "records_before" in files.columns else lit(0)
    )
    with_header = files.withColumn("header", header_fields(col("csv_text")))
    with_metadata = with_header.select(
        "league_id", *header_exprs, "csv_text", record_offset.alias("before")
    )
    records = (
        with_metadata.select(
            "*", posexplode(split_records(col("csv_text"))).alias("place", "record")
        )
        .filter(col("place") > 0)
        .withColumn("record_no", (col("before") + col("place")).cast("int"))
        .drop("csv_text", "before", "place")
    )
    repartitioned = repartition_across_cores(
        records, "league_id", floor(col("record_no") / RECORDS_PER_RUN)
    )
    return repartitioned.withColumn("fields", split_fields(col("record"))).drop(
        "record"
    )
