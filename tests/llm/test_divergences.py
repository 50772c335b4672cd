"""Source divergences against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeforge.llm import divergences

SCHEMA = "text string, lang string, source string, term string"


def slow_audit(docs, least, top):
    files, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        files[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for lang in files:
        kept = [t for t, n in files[lang].items() if n >= least]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def chances(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p = {s: chances(c) for s, c in groups.items()}
        q = chances(sum(groups.values(), Counter()))
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s in groups:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return found


@pytest.mark.parametrize("held", [5, 100_000])
def test_audit(spark, monkeypatch, held):
    monkeypatch.setattr(divergences, "HELD", held)
    rng = random.Random(5)
    words = ["the", "The", "été", "naïve", "Zoo", "x1y", "a_b", "猫", *(f"w{chr(97 + i)}" for i in range(20))]
    docs = [(" ".join(rng.choices(words[: 8 + 4 * (i % 5)], k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), "x") for i in range(300)]
    docs += [(None, "en", "no text", "x"), ("alone", "fr", "one", "x"), ("few", "it", "one", "x"), ("words", "it", "two", "x"), *[("hot " * 9, "en", "b", None)] * 40]
    got = divergences.source_divergences(spark.createDataFrame(docs, SCHEMA), min_documents=4, top_terms=5).collect()
    assert {tuple(r) for r in got} == slow_audit(docs, 4, 5) and len(got) == len(slow_audit(docs, 4, 5))


def test_no_documents(spark):
    assert divergences.source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chances_of_huge_counts():
    count, total, terms = 3 * 10**14, 10**15, 10**8
    assert divergences.chances(np.array([count]), np.array([total]), terms)[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)
