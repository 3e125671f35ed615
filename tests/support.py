"""Helpers for writing small test tables and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from recordflow.operators.skew import HOT_KEY_ROWS_SETTING
from recordflow.schemas import FEEDS, TABLES
from recordflow.sources.workspace import LARGE_INPUT_SETTING, session_settings

SUNDAY = datetime(2024, 1, 7, 4)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(18,6)": pa.decimal128(18, 6),
}
# Defaults for each feed's non-nullable columns.
_FEED_DEFAULTS = {
    "search_pages": {
        "run_id": 1,
        "page_no": 1,
        "observed_at": SUNDAY,
        "url": "https://homes.example/search",
    },
    "detail_pages": {
        "run_id": 1,
        "fetched_at": SUNDAY,
        "url": "https://homes.example/offer",
    },
    "listing_cards": {
        "run_id": 1,
        "page_no": 1,
        "card_pos": 0,
        "observed_at": SUNDAY,
        "price_present": True,
    },
    "listing_records": {
        "run_id": 1,
        "job_name": "north",
        "page_no": 1,
        "card_pos": 0,
        "observed_at": SUNDAY,
        "received_at": SUNDAY,
    },
    "geocode_responses": {"requested_at": SUNDAY, "lng": 0.0, "lat": 0.0},
    "asset_fetches": {
        "run_id": 1,
        "asset_pos": 0,
        "requested_at": SUNDAY,
        "asset_url": "https://homes.example/1.jpg",
    },
    "image_responses": {
        "requested_at": SUNDAY,
        "asset_url": "https://homes.example/1.jpg",
    },
}


def splitting_hot_keys(spark):
    """Treat every input as large and set the hot-key threshold to 12 rows, so small tests exercise skew handling."""
    return session_settings(
        spark, {LARGE_INPUT_SETTING: "0", HOT_KEY_ROWS_SETTING: "12"}
    )


def without_broadcasts(spark):
    """Disable automatic broadcast joins, so small test inputs are shuffled like large ones."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def frames_written() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written to Parquet in the block, since a job's result only reads those files back."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield written_dfs


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(rows: DataFrame) -> list[tuple[set[str], int]]:
    """Execute a DataFrame and return the column names and row count of each shuffle."""

    def walk_plan(node) -> Iterator[tuple[set[str], int]]:
        if node.nodeName() == "Exchange":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    rows.collect()
    return list(walk_plan(rows._jdf.queryExecution().executedPlan().executedPlan()))


def after(**offset) -> datetime:
    return SUNDAY + timedelta(**offset)


def _arrow_type(spark_type: str) -> pa.DataType:
    return (
        pa.list_(_arrow_type(spark_type[6:-1]))
        if spark_type.startswith("array<")
        else _ARROW_TYPES[spark_type]
    )


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet. Feed rows fall back to sequential IDs and defaults; other missing columns are null."""
    table = TABLES[table_name]
    if table_name in FEEDS:
        rows = [
            {table.key[0]: row_id, **_FEED_DEFAULTS[table_name], **row}
            for row_id, row in enumerate(rows, 1)
        ]
    rows = [
        (
            row | {"living_area": Decimal(row["living_area"])}
            if row.get("living_area")
            else row
        )
        for row in rows
    ]
    schema = pa.schema(
        {
            column: _arrow_type(spark_type)
            for column, spark_type in table.columns.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to a data directory and return its path. Unspecified tables are empty."""
    for table_name in TABLES:
        write_rows(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows, deduplicated by key."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return list(
        {
            tuple(row[column] for column in TABLES[table_name].key): row for row in rows
        }.values()
    )


def latest_listing_rows(data_dir: str) -> list[dict]:
    history = sorted(
        table_rows(data_dir, "listing_version"), key=lambda row: row["version_no"]
    )
    return list({row["listing_id"]: row for row in history}.values())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point rounding cannot change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def to_sorted_tuples(result, *columns: str) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = [
        table[column].to_pylist() for column in columns or table.column_names
    ]
    return sorted(zip(*column_values, strict=True), key=_sort_key)


def assert_rows(result, expected, *columns: str) -> None:
    actual = to_sorted_tuples(result, *columns)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query's output."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, to_sorted_tuples(expected))
