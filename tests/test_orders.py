"""Orders and statuses: checks, insert-only loads, ordered merges and notifications."""

from __future__ import annotations

import pytest

from lakeforge.operators.merge import MergeConflict, WhenMatched, WhenNotMatched, merge
from tests.conftest import data_dir


def test_merge_clause_rules(spark):
    # made-up rows reproducing a multi-clause merge: update, delete, insert, ignored
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)], "id int, name string, value double")
    source = spark.createDataFrame(
        [(2, "b", 15.2, "update"), (3, "c", 0.0, "delete"), (4, "d", 5.7, "insert"), (11, "z", 9.9, "update"),
         (7, "g", 7.7, "insert")],
        "id int, name string, value double, type string",
    )
    clauses = [
        WhenMatched("update", "s.type = 'update'", {"value": "s.value"}),
        WhenMatched("delete", "s.type = 'delete'"),
        WhenNotMatched("s.type = 'insert'"),
    ]
    got = merge(target, source, ["id"], clauses)
    assert sorted((r.id, r.value) for r in got.collect()) == [(1, 1.0), (2, 15.2), (4, 5.7), (7, 7.7)]
    dup = source.unionByName(source.limit(1))
    with pytest.raises(MergeConflict):
        merge(target, dup, ["id"], clauses)


def test_merge_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "old")], "id int, v string")
    source = spark.createDataFrame([(None, "new")], "id int, v string")
    got = merge(target, source, ["id"], [WhenMatched("update"), WhenNotMatched()])
    assert sorted(r.v for r in got.collect()) == ["new", "old"]
