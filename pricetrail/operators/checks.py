"""Data quality checks. Each check identifies the rows that violate it, and a report counts the violations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)

ERROR, WARN, PASS = "error", "warn", "pass"


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. Rows where ``broken`` evaluates to null pass."""

    name: str
    broken: Column
    severity: str = ERROR


@dataclass(frozen=True)
class TableCheck:
    """A check spanning multiple rows or tables, defined by a DataFrame of its violations."""

    name: str
    violations: DataFrame
    severity: str = ERROR


def not_null(column: str, name: str | None = None) -> RowCheck:
    return RowCheck(name or f"{column}_not_null", col(column).isNull())


def positive(column: str, name: str | None = None) -> RowCheck:
    return RowCheck(name or f"{column}_positive", col(column) <= 0)


def accepted_values(
    name: str, column: str, values: Sequence[str], severity: str = ERROR
) -> RowCheck:
    return RowCheck(name, ~col(column).isin(*values), severity)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_column: str = "copies"
) -> DataFrame:
    """Return the keys that occur more than once, with their row counts."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias(count_column))
        .filter(col(count_column) > 1)
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Return non-null ``child`` keys missing from ``parent``, with an ``orphan_rows`` count and any ``agg_exprs``.

    The child is aggregated to one row per key before the join, so hot keys don't cause skew.
    """
    child_keys = (
        child.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("orphan_rows"), *agg_exprs)
    )
    return child_keys.join(parent, key, "left_anti")


def unique(df: DataFrame, key: str, name: str | None = None) -> TableCheck:
    return TableCheck(
        name or f"{key}_unique",
        find_duplicate_keys(df.filter(col(key).isNotNull()), [key]),
    )


def build_foreign_key_check(
    name: str, child: DataFrame, parent: DataFrame, key: str
) -> TableCheck:
    return TableCheck(
        name,
        find_orphan_keys(child, parent, key).withColumnRenamed("orphan_rows", "weight"),
    )


def find_row_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return one row per input row and failed check, with the check's ``rule`` and ``severity``."""
    violations = [
        when(
            check.broken,
            struct(
                lit(check.name).alias("rule"), lit(check.severity).alias("severity")
            ),
        )
        for check in checks
    ]
    return df.select("*", inline(array(*violations))).filter("rule is not null")


def count_row_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Count the violations of each check in a single pass over ``df``."""
    totals = [
        struct(
            *_check_metadata_columns(check), count_if(check.broken).alias("violations")
        )
        for check in checks
    ]
    return df.agg(array(*totals).alias("totals")).select(inline_outer("totals"))


def count_violations(check: TableCheck) -> DataFrame:
    """Count the violations of a table check, weighting rows by the ``weight`` column if present."""
    weight = col("weight") if "weight" in check.violations.columns else lit(1)
    return check.violations.agg(
        *_check_metadata_columns(check),
        coalesce(F.sum(weight), lit(0)).alias("violations"),
    )


def report(counts: Sequence[DataFrame]) -> DataFrame:
    """Union the violation counts and add a ``status``: pass if there are none, otherwise the check's severity."""
    status = when(col("violations") == 0, PASS).otherwise(col("severity"))
    return reduce(DataFrame.unionByName, counts).withColumn("status", status)


def checks_passed(results: DataFrame) -> bool:
    """Return whether the report has no errors. Warnings don't count as failures."""
    return results.filter(col("status") == ERROR).isEmpty()


def _check_metadata_columns(check: RowCheck | TableCheck) -> list[Column]:
    return [lit(check.name).alias("check_name"), lit(check.severity).alias("severity")]
