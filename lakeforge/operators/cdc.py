"""Applying change feeds: keep the latest change per key, with tombstones for deletes.

The state is one row per key holding the winning change and a delete flag.  Applying a
batch is ``state ∪ batch`` followed by a max per key over (sequence, is_delete, payload):
an associative, commutative merge, so the result does not depend on row order or on how
the feed is split into batches, and replaying a batch changes nothing.  Keeping the
tombstone stops a late change with a lower sequence from reviving a deleted key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETED = "__deleted"
SEQ = "__seq"


def changes_to_state(
    changes: DataFrame, keys: Sequence[str], sequence: Column, is_delete: Column, payload: Sequence[str]
) -> DataFrame:
    """Shape raw changes as state rows: keys, sequence, delete flag, payload."""
    return changes.select(
        *keys, sequence.alias(SEQ), F.coalesce(is_delete, F.lit(False)).alias(DELETED), *payload
    )


def merge_state(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce state rows to the winner per key: highest sequence, a delete winning ties."""
    rest = [c for c in state.columns if c not in keys and c not in (SEQ, DELETED)]
    packed = F.struct(F.col(SEQ), F.col(DELETED), *[F.col(c) for c in rest])
    return (
        state.groupBy(*keys)
        .agg(F.max(packed).alias("__w"))
        .select(*keys, F.col(f"__w.{SEQ}").alias(SEQ), F.col(f"__w.{DELETED}").alias(DELETED),
                *[F.col(f"__w.{c}").alias(c) for c in rest])
    )


def apply_changes(
    state: DataFrame | None, changes: DataFrame, keys: Sequence[str], sequence: Column, is_delete: Column,
    payload: Sequence[str],
) -> DataFrame:
    """New state after applying ``changes`` to ``state`` (``None`` for an empty table)."""
    batch = changes_to_state(changes, keys, sequence, is_delete, payload)
    combined = batch if state is None else state.unionByName(batch)
    return merge_state(combined, keys)


def live_rows(state: DataFrame, sequence_name: str) -> DataFrame:
    """The visible table: winners that are not deletes, with the sequence under its own name."""
    return state.filter(~F.col(DELETED)).drop(DELETED).withColumnRenamed(SEQ, sequence_name)
