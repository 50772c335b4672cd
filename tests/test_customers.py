"""Customer change feed: rules, current state, history reads, views and checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.quality import ExpectationFailed
from lakeforge.plans import customers as cu
from tests.conftest import assert_same, data_dir, duck, rows_of_spark

CASES = [
    (cu.customers_bronze_clean, cu.BRONZE_CLEAN_SQL),
    (cu.customer_rule_metrics, cu.CUSTOMER_RULE_METRICS_SQL),
    (cu.customers_current, cu.CUSTOMERS_CURRENT_SQL),
    (cu.customers_as_of_time, cu.AS_OF_TIME_SQL),
    (cu.customers_as_of_version, cu.AS_OF_VERSION_SQL),
    (cu.customer_history_summary, cu.CUSTOMER_HISTORY_SUMMARY_SQL),
    (cu.restore_customers, cu.RESTORE_CUSTOMERS_SQL),
    (cu.recover_deleted_customers, cu.RECOVER_DELETED_CUSTOMERS_SQL),
    (cu.customer_history_retention, cu.CUSTOMER_HISTORY_RETENTION_SQL),
    (cu.customer_profile_fill, cu.CUSTOMER_PROFILE_FILL_SQL),
    (cu.mask_customer_emails, cu.MASK_CUSTOMER_EMAILS_SQL),
    (cu.state_row_filter, cu.STATE_ROW_FILTER_SQL),
    (cu.email_domain_counts, cu.EMAIL_DOMAIN_COUNTS_SQL),
    (cu.customer_null_profile, cu.CUSTOMER_NULL_PROFILE_SQL),
    (cu.clean_customers, cu.CLEAN_CUSTOMERS_SQL),
    (cu.email_id_conflicts, cu.EMAIL_ID_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_customers_match_sql(spark, scale, fn, sql):
    folder = data_dir(scale)
    assert_same(fn(spark, folder), duck(folder), sql)


def test_rule_metrics_add_up(spark):
    folder = data_dir("odd")
    total = cu.feed(spark, folder).count()
    for r in cu.customer_rule_metrics(spark, folder).collect():
        assert r.passed + r.failed == total


def test_missing_id_fails_before_anything_is_returned(spark):
    cols = ", ".join(f"{c} string" for c in cu.FEED_COLUMNS)
    # made-up change rows for the test
    rows = [("1", "NEW", "100", "a", "a@b.com", "x", "c", "CA", "00001"),
            (None, "NEW", "101", "b", "b@b.com", "x", "c", "CA", "00002")]
    with pytest.raises(ExpectationFailed, match="valid_id: 1 rows"):
        cu.clean_changes(spark.createDataFrame(rows, cols))


def _changes(spark, rows):
    cols = ", ".join(f"{c} string" for c in cu.FEED_COLUMNS)
    return spark.createDataFrame(rows, cols)


def test_cdc_order_and_batching_do_not_matter(spark):
    # made-up change rows: a late update with a lower sequence must not revive a delete
    rows = [
        ("1", "NEW", "10", "ann", "a@x.com", "s", "c", "CA", "00001"),
        ("1", "UPDATE", "20", "ann2", "a@x.com", "s", "c", "CA", "00001"),
        ("1", "DELETE", "30", None, None, None, None, None, None),
        ("1", "UPDATE", "25", "late", "a@x.com", "s", "c", "CA", "00001"),
        ("2", "NEW", "10", "bob", "b@x.com", "s", "c", "NY", "00002"),
        ("2", "UPDATE", "40", "bob2", "b@x.com", "s", "c", "NY", "00002"),
        ("3", "UPDATE", "5", "cy", "c@x.com", "s", "c", "TX", "00003"),
        ("3", "DELETE", "5", None, None, None, None, None, None),
    ]
    whole = rows_of_spark(cu.current_customers(_changes(spark, rows)))
    assert [r[0] for r in whole] == [2]
    assert whole[0][2] == "bob2"
    for split in (2, 3, 5):
        state = None
        for i in range(0, len(rows), split):
            state = cu.change_state(_changes(spark, list(reversed(rows))[i:i + split]), state)
        assert rows_of_spark(cu.current_from_state(state)) == whole


def test_as_of_time_edges(spark):
    folder = data_dir("sf0.01")
    clean = cu.customers_bronze_clean(spark, folder)
    lo, hi = cu._seq_bounds(clean)
    assert cu.as_of_time(clean, lo - 1).count() == 0
    assert rows_of_spark(cu.as_of_time(clean, hi)) == rows_of_spark(cu.current_customers(clean))
    with pytest.raises(ValueError):
        cu.as_of_time(clean, lo, horizon=lo + 1)


def test_version_above_highest_is_error(spark):
    clean = cu.customers_bronze_clean(spark, data_dir("sf0.01"))
    n = cu.versions(clean).count()
    cu.as_of_version(clean, n)
    with pytest.raises(ValueError):
        cu.as_of_version(clean, n + 1)


def test_restore_changes_applied_give_old_state(spark):
    clean = cu.customers_bronze_clean(spark, data_dir("odd"))
    at = cu.default_moment(clean)
    old = cu.as_of_time(clean, at).select("customer_id", *cu.PAYLOAD)
    now = cu.current_customers(clean)
    changes = cu.restore_changes(cu.as_of_time(clean, at), now)
    assert rows_of_spark(cu.apply_restore(now, changes)) == rows_of_spark(old)


def test_retention_keeps_reads_after_horizon(spark):
    clean = cu.customers_bronze_clean(spark, data_dir("odd"))
    horizon = cu.default_horizon(clean)
    purged = cu.purged_changes(clean, horizon)
    kept = clean.distinct().exceptAll(purged)
    for at in (horizon, horizon + 3600, cu._seq_bounds(clean)[1]):
        assert rows_of_spark(cu.as_of_time(kept, at)) == rows_of_spark(cu.as_of_time(clean, at))


def test_redacted_view_counts_match_state_counts(spark):
    folder = data_dir("odd")
    real = rows_of_spark(cu.customer_counts_by_state(spark, folder).drop("updated_at"))
    for restricted in (True, False):
        view = cu.redact_customer_view(spark, folder, restricted=restricted)
        assert rows_of_spark(view.groupBy("state").count()) == real
    red = cu.redact_customer_view(spark, folder, restricted=True)
    assert red.filter(F.col("email") != "REDACTED").count() == 0


def test_masks_keep_short_values(spark):
    from lakeforge.functions.text import mask_fixed_tail, mask_keep_tail

    df = spark.createDataFrame([("ab",), ("abc",), (None,), ("é@xyz",)], "e string")
    got = df.select(mask_keep_tail(F.col("e")).alias("m"), mask_fixed_tail(F.col("e")).alias("f")).collect()
    assert [(r.m, r.f) for r in got] == [("ab", "ab"), ("*bc", "******bc"), (None, None), ("***yz", "******yz")]


def test_email_initials_same_through_every_udf(spark):
    folder = data_dir("odd")
    assert_same(cu.email_initial_counts(spark, folder), duck(folder), cu.EMAIL_INITIAL_COUNTS_SQL)
    cu.register_first_letter(spark)
    cur = cu.customers_current(spark, folder)
    cur.createOrReplaceTempView("current_customers_udf")
    via_sql = spark.sql("SELECT email_initial(email) AS i, count(*) AS n FROM current_customers_udf GROUP BY 1")
    via_row = cur.groupBy(cu.first_letter_udf()(F.col("email")).alias("i")).agg(F.count(F.lit(1)).alias("n"))
    via_vec = cur.groupBy(cu.first_letter_vectorized()(F.col("email")).alias("i")).agg(F.count(F.lit(1)).alias("n"))
    assert rows_of_spark(via_sql) == rows_of_spark(via_row) == rows_of_spark(via_vec)
    edge = spark.createDataFrame([("",), (None,), ("ébc",)], "email string")
    got = [r.i for r in edge.select(cu.first_letter_vectorized()(F.col("email")).alias("i")).collect()]
    assert got == [None, None, "é"]


def test_counts_by_state_match_sql(spark):
    folder = data_dir("odd")
    got = cu.customer_counts_by_state(spark, folder)
    sql = f"WITH cur AS ({cu.CUSTOMERS_CURRENT_SQL}) SELECT state, count(*) AS customer_count FROM cur GROUP BY state"
    assert_same(got.drop("updated_at"), duck(folder), sql)
    assert got.select("updated_at").distinct().count() == 1
