"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelhouse.bronze.tables import CATALOGUE_COLUMNS, LOADED_AT
from reelhouse.operators.schemas import create_local_df
from reelhouse.statements import build_statement

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
SCHEMAS = {
    **{
        source: pa.schema(
            [*((name, pa.string()) for name in columns), (LOADED_AT, _TIMESTAMP_TYPE)]
        )
        for source, columns in CATALOGUE_COLUMNS.items()
    },
    "dollar_quotes": pa.schema(
        {
            "cotacao_compra": pa.float64(),
            "data_hora_cotacao": pa.string(),
            LOADED_AT: _TIMESTAMP_TYPE,
        }
    ),
    "landing_records": pa.schema(
        {
            "record_id": pa.int64(),
            "file_id": pa.int64(),
            "source_name": pa.string(),
            "landed_at": _TIMESTAMP_TYPE,
            "record_text": pa.string(),
        }
    ),
    "rate_responses": pa.schema(
        {
            "response_id": pa.int64(),
            "fetched_at": _TIMESTAMP_TYPE,
            "json_text": pa.string(),
        }
    ),
}


def march_timestamp(day: int, hour: int = 9, minute: int = 0) -> datetime:
    """Return a UTC load timestamp in March 2026."""
    return datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def row(film: object, at: datetime = march_timestamp(2), **fields: object) -> dict:
    """Build a raw catalogue row. Omitted fields are null."""
    return {"id": None if film is None else str(film), LOADED_AT: at, **fields}


def quote(rate: float, quoted_at: str, at: datetime = march_timestamp(2)) -> dict:
    return {"cotacao_compra": rate, "data_hora_cotacao": quoted_at, LOADED_AT: at}


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the raw tables to a data directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.pop(name, [])), schema),
            data_dir / f"{name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def run_named_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL statement and return its rows."""
    return run_sql(data_dir, build_statement(name)).to_pylist()


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows are equal as multisets, with a float tolerance for differences in summation order."""

    def sort_key(values: tuple) -> tuple:
        non_floats = [
            v.timestamp() if isinstance(v, datetime) else v
            for v in values
            if not isinstance(v, float)
        ]
        return repr(non_floats), [
            round(v, 9) if isinstance(v, float) else -math.inf for v in values
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
                or math.isnan(left)
                and math.isnan(right)
            )
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, name: str) -> None:
    """Assert that the result matches the named SQL statement's columns, types and rows."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, build_statement(name))
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame that Spark can read without starting a Python worker."""
    return create_local_df(spark, ddl, rows)


def create_raw_df(spark: SparkSession, source: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given raw table."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[source]))


def write_landing_file(
    landing_dir: Path, source: str, text: str, day: int = 30, file_id: int = 1
) -> None:
    """Write a CSV file to the landing directory, under the `drop` partition for a day in March 2026."""
    partition_dir = (
        landing_dir
        / f"csv/source_name={source}/drop=202603{day:02}T090000Z/file_id={file_id}/part=0"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "delivery.csv").write_text(text, encoding="utf-8")


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this shows the final AQE plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of the block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def measure_shuffle_bytes[T](
    spark: SparkSession, func: Callable[[], T]
) -> tuple[T, int]:
    """Run `func` with automatic broadcast joins disabled and return its result and the shuffle bytes written.

    Uses the local executor's metric because Spark may delete shuffle files on any garbage collection.
    """
    executor_metrics = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    shuffle_counter = executor_metrics.METRIC_SHUFFLE_BYTES_WRITTEN()
    bytes_before = shuffle_counter.getCount()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = func()
    return result, shuffle_counter.getCount() - bytes_before
