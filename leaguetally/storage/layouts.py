"""Large tables bucketed or partitioned by league once, so downstream jobs avoid shuffles and full scans."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from leaguetally.operators.joins import SHARD, bucket_count, filter_leagues, task_count
from leaguetally.session import settings_unless_set
from leaguetally.storage import paths
from leaguetally.storage.parquet import LONG_TABLE_OPTIONS

BUCKET_COUNT_FILE = "_BUCKETS"
BUCKET_KEY = ["league_id", SHARD]
# Avoids Spark's sort by bucket when a task writes only one bucket. Tasks with multiple buckets still sort.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table bucketed by league and shard, so joins on those columns read it without a shuffle."""

    spark: SparkSession
    path: str
    schema: str

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return paths.read_number(self.spark, self.path, BUCKET_COUNT_FILE) is not None

    def write(self, df: DataFrame) -> None:
        """Overwrite the table.

        Input with `bucket_count` partitions on `BUCKET_KEY` is written as one file per partition, without a sort.
        """
        paths.check_replaceable(self.spark, self.path)
        num_buckets = bucket_count(df)
        writer = (
            df.write.format("parquet")
            .options(**LONG_TABLE_OPTIONS)
            .bucketBy(num_buckets, *BUCKET_KEY)
        )
        with self._catalog_name() as table_name, settings_unless_set(
            self.spark, UNSORTED_WRITE_SETTINGS
        ):
            writer.saveAsTable(
                table_name,
                mode="overwrite",
                path=paths.qualify_path(self.spark, self.path),
            )
        paths.mark_done(self.spark, self.path)
        paths.write_number(self.spark, self.path, BUCKET_COUNT_FILE, num_buckets)

    def read(self) -> DataFrame:
        """Read the table, including the shard column."""
        num_buckets = paths.read_number(self.spark, self.path, BUCKET_COUNT_FILE)
        location = (
            paths.qualify_path(self.spark, self.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}, {SHARD} int) USING parquet "
                f"CLUSTERED BY ({', '.join(BUCKET_KEY)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"leaguetally_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class EntriesByLeague:
    """Entries partitioned by a hash of the league ID, so reads for specific leagues use partition pruning."""

    stored: DataFrame
    folders: int

    @classmethod
    def store_once(
        cls, entries: DataFrame, id_col: str, path: str
    ) -> "EntriesByLeague":
        """Write the entries unless a previous run already wrote them."""
        spark = entries.sparkSession
        if paths.read_number(spark, path, BUCKET_COUNT_FILE) is None:
            sorted_entries = entries.withColumn(
                "folder", _league_partition(task_count(entries))
            ).orderBy("folder", "league_id", id_col)
            sorted_entries.write.partitionBy("folder").parquet(
                f"{path}/entries", "overwrite"
            )
            paths.write_number(spark, path, BUCKET_COUNT_FILE, task_count(entries))
        schema = entries.withColumn("folder", _league_partition(1)).schema
        return cls(
            spark.read.schema(schema).parquet(f"{path}/entries"),
            paths.read_number(spark, path, BUCKET_COUNT_FILE),
        )

    def of(self, leagues: DataFrame) -> DataFrame:
        """Return the entries for the given leagues."""
        partitions = [
            row[0]
            for row in leagues.select(_league_partition(self.folders))
            .distinct()
            .collect()
        ]
        return filter_leagues(
            self.stored.filter(col("folder").isin(partitions)).drop("folder"), leagues
        )


def _league_partition(num_partitions: int) -> Column:
    return pmod(F.hash("league_id"), lit(num_partitions))
