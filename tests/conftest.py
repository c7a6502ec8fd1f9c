"""Session-scoped fixtures for Spark, DuckDB and the league tables."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leaguetally.session import build_session, settings_unless_set
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour offset with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
    }
    # Allow one retry per task so that tests can simulate executor loss.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    with settings_unless_set(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def given_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(given_data, tmp_path_factory) -> str:
    """Return a directory of the sf0.001 tables with the edge-case leagues from `made_up` appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name, rows in made_up.generate_edge_case_tables().items():
        base = pq.read_table(given_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([base, pa.Table.from_pylist(rows, base.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def tables(data_dir) -> dict[str, list[dict]]:
    return {
        path.stem: pq.read_table(path).to_pylist()
        for path in Path(data_dir).glob("*.parquet")
    }


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        yield connection
