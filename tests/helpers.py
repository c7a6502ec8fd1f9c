"""Helpers for comparing results and building small test inputs."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaguetally.sources.tables import SCHEMAS


def to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))
    return [tuple(row) for row in rows]


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and rounding doubles to nine decimals."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_to_comparable, row)) for row in to_tuples(rows))
        for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).items())[:3]
    missing = list((expected_counts - actual_counts).items())[:3]
    assert not extra and not missing, f"surplus: {extra}\nmissing: {missing}"


def evaluate(spark, column_fn, rows: list[tuple], schema: str) -> list:
    """Apply a column function to the input columns and collect one result per row."""
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]


def measure_shuffle(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute a DataFrame and sum a metric over its shuffles: rows written by default, or bytes with ``dataSize``."""

    def sum_metric(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_metric(fresh_df._jdf.queryExecution().executedPlan())


def add_rows(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a league table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_league_files(storage_dir: Path) -> dict[str, bytes]:
    """Return the contents of every file under the leagues directory, keyed by relative path."""
    root = storage_dir / "leagues"
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash
