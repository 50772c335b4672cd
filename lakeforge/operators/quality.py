"""Data-quality rules: warn (count), drop (filter) or fail (stop before writing).

A rule's condition is evaluated on the output columns of a query; a NULL result counts as
a violation.  All rules are counted in one aggregation pass over the input before any row
is dropped, and a fail rule raises before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("warn", "drop", "fail")


class ExpectationFailed(Exception):
    """A fail rule was violated; nothing was written."""


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str  # SQL boolean expression over the rows' columns
    action: str = "warn"

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}")

    def passed(self) -> Column:
        """TRUE when the row satisfies the rule; NULL results are violations."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


def rule_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, action, passed, failed — counted over every input row."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(r.passed()).alias(f"__p{i}") for i, r in enumerate(rules)]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{r.name}', '{r.action}', `__p{i}`" for i, r in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {parts}) AS (rule, action, passed)", "__rows").select(
        "rule", "action", "passed", (F.col("__rows") - F.col("passed")).alias("failed")
    )


def check_fail_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise ``ExpectationFailed`` naming each violated fail rule and its count of breaking rows."""
    fail = [r for r in rules if r.action == "fail"]
    if not fail:
        return
    counts = df.agg(*[F.count_if(~r.passed()).alias(r.name) for r in fail]).first()
    broken = {r.name: counts[r.name] for r in fail if counts[r.name]}
    if broken:
        detail = ", ".join(f"{name}: {n} rows" for name, n in broken.items())
        raise ExpectationFailed(f"fail rules violated ({detail}); nothing written")


def drop_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every drop rule (warn and fail rules do not filter)."""
    keep = F.lit(True)
    for r in rules:
        if r.action == "drop":
            keep = keep & r.passed()
    return df.filter(keep)


def rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing at least one drop rule, for a quarantine table."""
    bad = F.lit(False)
    for r in rules:
        if r.action == "drop":
            bad = bad | ~r.passed()
    return df.filter(bad)


def enforce(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Check fail rules (raising before any write), then drop rows violating drop rules."""
    check_fail_rules(df, rules)
    return drop_violations(df, rules)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (non-NULL) occurring more than once: occurrences and number of distinct full rows."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = df.filter(cond).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        rows.groupBy(*keys)
        .agg(F.sum("__n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("occurrences") > 1)
    )


def dependency_violations(df: DataFrame, determinant: Column, dependent: Column, name: str, count_name: str) -> DataFrame:
    """Values of ``determinant`` (non-NULL) linked to more than one distinct ``dependent``."""
    pairs = df.select(determinant.alias(name), dependent.alias("__dep")).filter(F.col(name).isNotNull()).distinct()
    return (
        pairs.groupBy(name).agg(F.count("__dep").alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def schema_differences(table_schema, batch_schema) -> tuple[list[str], list[str]]:
    """Columns the batch adds to the table, and columns whose type changed."""
    table = {f.name: f.dataType for f in table_schema.fields}
    added = [f.name for f in batch_schema.fields if f.name not in table]
    changed = [f.name for f in batch_schema.fields if f.name in table and table[f.name] != f.dataType]
    return added, changed


class SchemaMismatch(Exception):
    """A batch's schema differs from the table's and evolution is off."""


def conform(table: DataFrame, batch: DataFrame, evolve: bool) -> DataFrame:
    """Append ``batch`` to ``table`` by column name.

    Without ``evolve`` a batch with new or retyped columns is rejected and the table is left
    as it was; with it, new columns are added and old rows get NULL in them.
    """
    added, changed = schema_differences(table.schema, batch.schema)
    if changed:
        raise SchemaMismatch(f"column types changed: {', '.join(changed)}")
    if added and not evolve:
        raise SchemaMismatch(f"batch adds columns {', '.join(added)}; enable schema evolution to accept them")
    return table.unionByName(batch, allowMissingColumns=True)


def type_with_sentinels(df: DataFrame, types: dict[str, str], sentinel: str = "NA", fill=0) -> DataFrame:
    """Type text columns, turning the ``sentinel`` text into ``fill`` and unparseable text
    into NULL (``CASE WHEN c = 'NA' THEN 0 ELSE try_cast(c)``)."""
    return df.withColumns({
        c: F.when(F.col(c) == sentinel, F.lit(fill).cast(t)).otherwise(F.col(c).try_cast(t)) for c, t in types.items()
    })
