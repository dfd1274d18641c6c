"""Data quality checks that share a single table scan and report failures instead of raising."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from reelhouse.operators.joins import union_by_name


@dataclass(frozen=True, eq=False)
class ConditionCheck:
    """Check that every row satisfies a condition, given as a Column or SQL expression.

    Rows where the condition is null count as unknown, and also as failed if ``null_fails`` is set.
    """

    name: str
    condition: Column | str
    null_fails: bool = False

    def counts(self) -> tuple[Column, Column]:
        """Return aggregate expressions for the failed and unknown row counts."""
        is_valid = (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )
        return count_if(
            ~is_valid.eqNullSafe(True) if self.null_fails else ~is_valid
        ), count_if(is_valid.isNull())


@dataclass(frozen=True)
class UniquenessCheck:
    """Check that keys are unique. Failures count duplicate keys, not rows, and nulls compare as equal."""

    name: str
    keys: tuple[str, ...]


type Check = ConditionCheck | UniquenessCheck


def run_checks(
    df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one result row per check, for the whole table or for each ``group_by`` group.

    All condition checks share a scan with the first uniqueness check; each additional uniqueness check adds a scan.
    """
    conditions = [check for check in checks if isinstance(check, ConditionCheck)]
    first, *remaining = [
        check for check in checks if isinstance(check, UniquenessCheck)
    ] or [None]
    results = union_by_name(
        [
            _evaluate_checks(df, conditions, first, group_by),
            *(_evaluate_checks(df, [], check, group_by) for check in remaining),
        ]
    )
    count_columns = ["total_records", "failed_records", "unknown_records"]
    return results.select(
        *group_by,
        "check_name",
        *count_columns,
        (col("failed_records") == 0).alias("passed"),
    )


def _evaluate_checks(
    df: DataFrame,
    conditions: Sequence[ConditionCheck],
    uniqueness_check: UniquenessCheck | None,
    group_by: Sequence[str],
) -> DataFrame:
    aggregates = {"total_records": count("*")}
    results = []
    for i, check in enumerate(conditions):
        aggregates[f"_failed_{i}"], aggregates[f"_unknown_{i}"] = check.counts()
        results.append(
            _build_check_result(check.name, col(f"_failed_{i}"), col(f"_unknown_{i}"))
        )
    if uniqueness_check:
        df = df.groupBy(*group_by, *uniqueness_check.keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        aggregates = {name: coalesce(F.sum(name), lit(0)) for name in aggregates}
        aggregates["_repeated"] = count_if(col("total_records") > 1)
        results.insert(
            0,
            _build_check_result(
                uniqueness_check.name, col("_repeated"), lit(0).cast("bigint")
            ),
        )
    totals = df.groupBy(*group_by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return totals.select(*group_by, "total_records", inline(array(results)))


def _build_check_result(name: str, failed: Column, unknown: Column) -> Column:
    return struct(
        lit(name).alias("check_name"),
        failed.alias("failed_records"),
        unknown.alias("unknown_records"),
    )


def check_foreign_key(
    child: DataFrame, child_key: Sequence[str], parent: DataFrame, foreign_key: str
) -> DataFrame:
    """Return one row counting child rows, orphan rows, duplicate child primary keys and unreferenced parent rows.

    Both tables are counted per ``foreign_key`` value in a single aggregation, so skewed keys are
    partially aggregated before the shuffle and no join is needed.
    """
    combined = union_by_name(
        [
            child.select(foreign_key, lit(True).alias("_is_child")),
            parent.select(foreign_key, lit(False).alias("_is_child")),
        ]
    )
    child_count = col("children")
    parent_count = col("parents")
    key_counts = combined.groupBy(foreign_key).agg(
        count_if("_is_child").alias("children"),
        count_if(~col("_is_child")).alias("parents"),
    )
    reference_counts = key_counts.select(
        child_count.alias("child_rows"),
        when(isnull(foreign_key) | (parent_count == 0), child_count).alias(
            "orphan_rows"
        ),
        when(isnull(foreign_key) | (child_count == 0), parent_count).alias(
            "unused_parents"
        ),
    )
    duplicate_keys = (
        child.groupBy(*child_key)
        .count()
        .where(col("count") > 1)
        .select(lit(1).alias("repeated_keys"))
    )
    metrics = reference_counts.unionByName(duplicate_keys, allowMissingColumns=True)
    totals = metrics.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics.columns)
    )
    return totals.withColumn("passed", col("orphan_rows") + col("repeated_keys") == 0)
