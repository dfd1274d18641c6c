"""Schema enforcement, and auditing of raw data against a declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    raise_error,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from reelhouse.functions.numbers import integer, number


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame is missing a declared column or has an undeclared one."""


def enforce_schema(
    df: DataFrame, schema: StructType, allow_undeclared: bool = False
) -> DataFrame:
    """Return the DataFrame with exactly the declared columns, column order and types.

    Missing columns raise immediately. So do undeclared ones, unless ``allow_undeclared`` is set, which drops them.
    A null in a non-nullable column fails the job that evaluates it.
    """
    actual_fields = {field.name: field for field in df.schema}
    missing = [name for name in schema.names if name not in actual_fields]
    undeclared = (
        []
        if allow_undeclared
        else [name for name in actual_fields if name not in schema.names]
    )
    if missing or undeclared:
        raise SchemaMismatchError(
            f"missing columns: {missing}; undeclared columns: {undeclared}"
        )
    return df.select(
        [_enforce_field(actual_fields[field.name], field) for field in schema]
    )


def _enforce_field(actual: StructField, declared: StructField) -> Column | str:
    needs_null_check = actual.nullable and not declared.nullable
    if actual.dataType == declared.dataType and not needs_null_check:
        return declared.name
    value = col(declared.name).cast(declared.dataType)
    if needs_null_check:
        value = coalesce(value, raise_error(f"required column {declared.name} is null"))
    return value.alias(declared.name)


def select_non_null(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the columns and drop rows where any is null, evaluating each expression only once.

    The optimizer would push a plain filter below the projection, parsing every string twice.
    It cannot push a filter below a generator.
    """
    return df.select(inline(array(struct(*columns)))).dropna()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).where(lit(False))


def create_local_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. The optimizer knows its size, and it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, values)) for values in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def audit_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Report presence, null count and cast failures in a single scan, with one row per declared or actual column."""
    actual_fields = {field.name: field for field in df.schema}
    not_counted = lit(None).cast("bigint")

    def audit_column(name: str) -> Column:
        if name in actual_fields and name in schema.names:
            status = "present"
            null_count = count_if(isnull(name))
            invalid_count = count(name) - count(
                _try_cast_field(actual_fields[name], schema[name])
            )
            passed = (
                (invalid_count == 0)
                if schema[name].nullable
                else (invalid_count + null_count == 0)
            )
        else:
            status = "undeclared" if name in actual_fields else "missing"
            null_count = not_counted
            invalid_count = not_counted
            passed = lit(False)
        return struct(
            lit(name).alias("column_name"),
            lit(status).alias("finding"),
            null_count.alias("null_values"),
            invalid_count.alias("bad_values"),
            passed.alias("passed"),
        )

    findings = [
        audit_column(name) for name in dict.fromkeys([*schema.names, *actual_fields])
    ]
    return df.agg(array(findings).alias("findings")).select(inline("findings"))


def _try_cast_field(actual: StructField, declared: StructField) -> Column:
    if isinstance(actual.dataType, StringType):
        if isinstance(declared.dataType, IntegralType):
            return integer(actual.name, declared.dataType.simpleString())
        if isinstance(declared.dataType, (DoubleType, FloatType)):
            return number(actual.name)
    return col(actual.name).try_cast(declared.dataType)
