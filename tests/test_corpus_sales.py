"""Corpus pattern jobs and sales analyses against their SQL statement."""

from __future__ import annotations

import pytest

from lakeforge.plans import corpus, sales
from tests.conftest import assert_same, data_dir, duck, rows_of_spark

CASES = [
    (corpus.corpus_pattern_counts, corpus.CORPUS_PATTERN_COUNTS_SQL),
    (corpus.corpus_pattern_matches, corpus.CORPUS_PATTERN_MATCHES_SQL),
    (sales.product_sales_by_year, sales.PRODUCT_SALES_BY_YEAR_SQL),
    (sales.part_availability, sales.PART_AVAILABILITY_SQL),
    (sales.loan_analysis, sales.LOAN_ANALYSIS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, fn, sql):
    folder = data_dir(scale)
    assert_same(fn(spark, folder), duck(folder), sql)


def test_patterns_on_accented_text(spark):
    # made-up sentences for the test
    docs = spark.createDataFrame(
        [(1, "Que sério! Isso é ótimo!! a@b.c"), (2, None), (3, "no marks here"), (4, "x_1!y!")],
        "doc_id bigint, text string",
    )
    counts = {r.doc_id: tuple(r)[1:] for r in corpus.pattern_counts(docs).collect()}
    assert counts[1] == (1, 3, 3, 8)
    assert counts[2] == (None, None, None, None)
    assert counts[3] == (0, 0, 0, 3)
    matches = rows_of_spark(corpus.words_before_bang(docs))
    assert matches == [(1, 1, "sério"), (1, 2, "ótimo"), (4, 1, "x_1"), (4, 2, "y")]


def test_line_revenue_rounds_half_up(spark):
    df = spark.createDataFrame([(10.05, 0.05), (100.0, 0.0), (0.10, 0.05)], "l_extendedprice double, l_discount double")
    got = [str(r.revenue) for r in sales.line_revenue(df).collect()]
    assert got == ["9.55", "100.00", "0.10"]
