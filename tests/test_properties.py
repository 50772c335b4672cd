"""Property tests: CDC apply and ordered-clause merges against brute-force models."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge.operators.cdc import apply_changes, live_rows
from lakeforge.operators.merge import WhenMatched, WhenNotMatched, merge

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

change = st.tuples(
    st.integers(1, 4),                      # key
    st.integers(0, 6),                      # sequence
    st.booleans(),                          # is delete
    st.sampled_from(["a", "b", None]),      # payload
)


def brute_current(rows):
    best = {}
    for k, seq, dele, p in rows:
        cand = (seq, dele, p is not None, p or "")
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, seq, dele, p))
    return sorted((k, seq, p) for _, (k, seq, dele, p) in best.values() if not dele)


@SETTINGS
@given(st.lists(change, max_size=14), st.integers(1, 4), st.randoms())
def test_cdc_any_order_any_batches_equals_model(spark, rows, batches, rnd):
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    state = None
    schema = "k int, seq int, del boolean, p string"
    for i in range(batches):
        part = shuffled[i::batches]
        df = spark.createDataFrame(part, schema)
        state = apply_changes(state, df, ["k"], F.col("seq"), F.col("del"), ["p"])
    if state is None:
        return
    got = sorted((r.k, r.seq, r.p) for r in live_rows(state, "seq").collect())
    assert got == brute_current(rows)


row = st.tuples(st.integers(1, 5), st.integers(0, 9))


@SETTINGS
@given(st.lists(row, max_size=5, unique_by=lambda r: r[0]), st.lists(row, max_size=5, unique_by=lambda r: r[0]))
def test_ordered_clauses_equal_python_model(spark, target_rows, source_rows):
    t = spark.createDataFrame(target_rows, "id int, v int")
    s = spark.createDataFrame(source_rows, "id int, v int")
    clauses = [
        WhenMatched("delete", "s.v = 0"),
        WhenMatched("update", "s.v > t.v", {"v": "s.v"}),
        WhenNotMatched("s.v % 2 = 1"),
    ]
    got = sorted(tuple(r) for r in merge(t, s, ["id"], clauses).collect())
    model = dict(target_rows)
    src = dict(source_rows)
    out = {}
    for k, v in model.items():
        if k in src:
            if src[k] == 0:
                continue
            out[k] = src[k] if src[k] > v else v
        else:
            out[k] = v
    for k, v in src.items():
        if k not in model and v % 2 == 1:
            out[k] = v
    assert got == sorted(out.items())


batch_row = st.tuples(st.integers(1, 6), st.integers(0, 3), st.text("ab", max_size=2))  # key, batch day, value


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(batch_row, min_size=1, max_size=12, unique_by=lambda r: (r[0], r[1])), st.randoms())
def test_partitioned_upsert_any_batch_order_equals_model(spark, rows, rnd):
    import datetime as dt

    from lakeforge.session import fresh_dir
    from lakeforge.sources import store

    schema = "k int, part int, file_date date, v string"
    day0 = dt.date(2024, 1, 1)
    batches = {}
    for k, d, v in rows:
        batches.setdefault(d, []).append((k, k % 2, day0 + dt.timedelta(days=d), v))
    order = list(batches) + [rnd.choice(list(batches))]  # every batch once, then one rerun
    rnd.shuffle(order)
    path = fresh_dir(spark, "prop-upsert")
    for d in order:
        src = spark.createDataFrame(batches[d], schema)
        store.upsert_partitioned(spark, src, path, ["k"], ["part"], newest_by="file_date")
    got = sorted(tuple(r) for r in store.read_as(spark, path, {"k": "int", "part": "int", "file_date": "date", "v": "string"}).collect())
    newest = {}
    for k, d, v in rows:
        if k not in newest or d > newest[k][0]:
            newest[k] = (d, v)
    want = sorted((k, k % 2, day0 + dt.timedelta(days=d), v) for k, (d, v) in newest.items())
    assert got == want
