"""Returning users, abandoned carts and rules for suggestions, against SQL and plain Python."""

from __future__ import annotations

from itertools import combinations

import pytest

from lakeforge.plans import shoppers
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(shoppers.user_retention, shoppers.USER_RETENTION_SQL), (shoppers.abandoned_carts, shoppers.ABANDONED_CARTS_SQL)])
def test_job_matches_sql(spark, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), sql)


def rules(baskets: list[set], min_share: float) -> dict:
    """Every rule, by counting every subset of every basket."""
    counts = {}
    for basket in baskets:
        for size in range(1, len(basket) + 1):
            for items in combinations(sorted(basket), size):
                counts[items] = counts.get(items, 0) + 1
    found = {}
    for items, n in counts.items():
        if len(items) > 1 and n >= 2 and n >= min_share * len(baskets):
            for item in items:
                rest = tuple(i for i in items if i != item)
                share = n / counts[rest]
                found[" + ".join(rest), item] = pytest.approx((n, share, share * len(baskets) / counts[item,]))
    return found


def as_rules(df) -> dict:
    rows = df.collect()
    found = {(r["items"], r.item_id): (r.purchases, r.confidence, r.lift) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rules_match_counts_of_all_subsets(spark, scale):
    sold = duck(data_dir(scale)).execute("""
        SELECT user_id, event_timestamp, list(i.item_id) FILTER (i.item_id IS NOT NULL)
        FROM (SELECT *, unnest(CASE WHEN len(items) > 0 THEN items ELSE [NULL] END) AS i FROM web_events
              WHERE event_name = 'finalize' AND ecommerce.purchase_revenue_in_usd IS NOT NULL) GROUP BY 1, 2""").fetchall()
    expected = rules([set(items or ()) for _, _, items in sold], 0.001)
    assert expected and as_rules(shoppers.items_bought_together(spark, data_dir(scale))) == expected


def test_rules_at_the_exact_limit_and_of_no_purchases(spark):
    baskets = [{"a", "b"}] * 3 + [{"a", "c"}] * 2 + [set()] * 5
    table = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>")
    for share in (0.2, 0.3, 0.31):  # three of ten are enough for 0.3
        assert as_rules(shoppers.bought_together(table, share)) == rules(baskets, share)
    assert shoppers.bought_together(table.limit(0)).count() == 0
