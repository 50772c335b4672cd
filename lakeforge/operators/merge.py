"""Row changes on tables without transactional storage: each returns the new contents.

``merge`` implements ordered ``WHEN [NOT] MATCHED [AND cond] THEN ...`` clauses with one
full outer join on the keys and one CASE per column.  Rules:

* the first clause whose condition is TRUE wins; a NULL condition is false;
* NULL keys never match;
* assignments read the old target values;
* unmatched target rows stay, unmatched source rows with no TRUE clause are ignored;
* ``SET *`` / ``INSERT *`` take target columns by name and ignore extra source columns;
* several source rows matching one target row is an error (checked unless disabled).

Conditions and assignments are SQL expressions over ``t.<col>`` (target) and
``s.<col>`` (source).  At scale restrict ``target`` to the partitions the source can
touch before merging (see ``lakeforge.plans.racing_ingest``), so the join reads only those.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WhenMatched:
    action: str  # "update" or "delete"
    condition: str | None = None
    set: dict[str, str] | None = None  # column -> SQL expression; None means SET *


@dataclass(frozen=True)
class WhenNotMatched:
    condition: str | None = None
    values: dict[str, str] | None = None  # column -> SQL expression; None means INSERT *


@dataclass
class MergeResult:
    rows: DataFrame
    clauses: list = field(default_factory=list)


class MergeConflict(Exception):
    """Several source rows match the same target row."""


def _cond(expr: str | None) -> Column:
    return F.lit(True) if expr is None else F.coalesce(F.expr(expr), F.lit(False))


def check_unique_source(source: DataFrame, keys: Sequence[str]) -> None:
    dup = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise MergeConflict(f"several source rows share the key {dup[0].asDict()}")


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[WhenMatched | WhenNotMatched],
    check_source: bool = True,
) -> DataFrame:
    """New target contents after the merge (target's columns, in target's order)."""
    if check_source:
        check_unique_source(source, keys)
    cols = target.columns
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = source.withColumn("__s", F.lit(True)).alias("s")
    on = None
    for k in keys:
        eq = F.col(f"t.{k}") == F.col(f"s.{k}")
        on = eq if on is None else on & eq
    j = t.join(s, on, "full")
    matched = F.col("t.__t").isNotNull() & F.col("s.__s").isNotNull()
    target_only = F.col("s.__s").isNull()
    source_only = F.col("t.__t").isNull()

    # Which clause fires: its index, or -1 (unchanged target row / ignored source row).
    fired = F.lit(-1)
    for i in reversed(range(len(clauses))):
        c = clauses[i]
        side = matched if isinstance(c, WhenMatched) else source_only
        fired = F.when(side & _cond(c.condition), F.lit(i)).otherwise(fired)
    j = j.withColumn("__fired", fired)

    def value(col: str) -> Column:
        out = F.col(f"t.{col}")
        for i in reversed(range(len(clauses))):
            c = clauses[i]
            if isinstance(c, WhenMatched) and c.action == "update":
                expr = F.col(f"s.{col}") if c.set is None else (F.expr(c.set[col]) if col in c.set else F.col(f"t.{col}"))
            elif isinstance(c, WhenNotMatched):
                expr = F.col(f"s.{col}") if c.values is None else (F.expr(c.values[col]) if col in c.values else F.lit(None))
            else:
                continue
            out = F.when(F.col("__fired") == i, expr).otherwise(out)
        return out.cast(dict(target.dtypes)[col]).alias(col)

    deleted = F.lit(False)
    for i, c in enumerate(clauses):
        if isinstance(c, WhenMatched) and c.action == "delete":
            deleted = deleted | (F.col("__fired") == i)
    keep = target_only | (matched & ~deleted) | (source_only & (F.col("__fired") >= 0))
    return j.filter(keep).select(*[value(c) for c in cols])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key is in ``source``, insert the rest (source wins)."""
    src = source.select(*target.columns)
    return target.join(src.select(*keys), list(keys), "left_anti").select(*target.columns).unionByName(src)


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str], condition: Column | None = None) -> DataFrame:
    """Rows of ``source`` (passing ``condition``) whose key is not in ``target``, one per key.

    Returns only the rows to append."""
    src = source if condition is None else source.filter(F.coalesce(condition, F.lit(False)))
    return src.dropDuplicates(list(keys)).join(target.select(*keys), list(keys), "left_anti").select(*target.columns)


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE condition`` as one projection; NULL conditions change nothing."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(
        *[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in df.columns]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE ... WHERE condition``; a NULL condition never deletes."""
    return df.filter(~F.coalesce(condition, F.lit(False)))
