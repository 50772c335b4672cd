"""Language identification, SimHash groups and benchmark leaks against brute force on small rows."""

from __future__ import annotations

import itertools
import os
import random
import time

import pytest
import xxhash
from pyspark.sql import functions as F

from lakeforge.llm import components, contamination, languages, simhash
from lakeforge.llm.shared import words_of
from tests.conftest import data_dir


def test_held_out_languages(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.fit(docs.where(~held_out))
    assert set(itertools.chain(*model.languages.values())) == {"en", "de", "fr", "es"}
    got = docs.where(held_out).where("text rlike '[a-z]{3}'").select("lang", languages.predict(spark, model, F.col("text")).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in got) > 0.97 * len(got)
    assert all(0 <= r.p.score <= 1 for r in got)


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"), (4, "", None), (5, "12 !?", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs)
    got = docs.select("doc_id", languages.predict(spark, model, F.col("text")).alias("p")).collect()
    assert {r.doc_id: r.p.lang for r in got} == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und"}
    empty = languages.fit(docs.where("false"))
    assert empty.predict("some text") == ("und", 0.0)


def slow_fingerprint(text, size=3):
    words = bytes(text or "", "utf-8").lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", "one", "One  TWO", "a b c", "a b c d É\tF", "x y " * 700])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


def roots(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_what_is_near(spark, distance):
    rng = random.Random(distance)
    prints = {0, 1 << 63, (1 << 63) | 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            for _ in range(rng.choice([1, 2, 3, 4])):
                value ^= 1 << rng.randrange(64)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    edges = [(r.a, r.b) for r in simhash.links(df, distance).collect()]
    near = [(signed(a), signed(b)) for a, b in itertools.combinations(prints, 2) if (a ^ b).bit_count() <= distance]
    assert {frozenset(e) for e in edges} <= {frozenset(e) for e in near}
    nodes = [signed(p) for p in prints]
    assert roots(nodes, edges) == roots(nodes, near)


def test_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = roots({n for e in edges for n in e}, edges)
    assert got.keys() == want.keys()
    pairs = {(got[n], want[n]) for n in want}
    assert len(pairs) == len({*want.values()}) == len({*got.values()}) == 3
    assert components.components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_near_duplicates(spark):
    base = " ".join(random.Random(1).choices("abcdefghij klmno pqrst uvw xyz".split(), k=900))
    texts = [None, "", "other words entirely", base, base.upper(), base + " end", "A b", "a B", None]
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    got = {r.id: (r.fingerprint, r.component) for r in simhash.near_duplicates(docs).collect()}
    prints = {i + 5: slow_fingerprint(t) for i, t in enumerate(texts)}
    near = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = roots(prints, near)
    assert got == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def slow_leaks(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1) if own else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    hit |= {*range(at, at + size)}
                    found.add(name)
    return len(words), len(hit), found


@pytest.mark.parametrize("block_words", [7, 100_000])
def test_leaks(spark, block_words):
    rng = random.Random(3)
    make = lambda n: " ".join(rng.choices("abc", k=n))
    items = [("1", make(12)), ("2", make(9)), ("3", make(5)), ("4", "A-b, a!"), ("5", None), ("6", ""), ("7", make(4)), ("8", "c c c c c c"), ("8b", "zz É")]
    items.append(("9", items[0][1]))
    texts = [make(n) for n in (0, 1, 3, 8, 30, 200, 400)] + [None, items[0][1], "x " + items[0][1].upper() + " y", "zz é", "zz\nÉ"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = contamination.with_leaks(docs, bench, window=4, block_words=block_words).select("doc.doc_id", "found.*").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, {*r["items"]}) for r in got} == {i: slow_leaks(t, items, 4) for i, t in enumerate(texts)}
    assert len(got) == len(texts)
    assert contamination.with_leaks(docs, bench.where("false")).where("found.n_hit > 0").count() == 0
    assert contamination.with_leaks(docs.where("false"), bench).count() == 0


def test_leaks_in_one_repeated_word_take_linear_time():
    automaton = contamination.ItemAutomaton([("1", [b"a"] * 100_000), ("2", [b"a"] * 3)], 10)
    started = time.process_time()
    assert automaton.leaks([b"a"] * 100_000) == ([(0, 100_000)], {0, 1})
    assert time.process_time() - started < 5


def test_removed_leaks(spark):
    passage = " ".join(f"q{i}" for i in range(15))
    filler = " ".join(f"f{i}" for i in range(40))
    half = passage.split()
    nested = " ".join([*half[:7], *half, *half[7:]])  # cutting the inner copy must not build another
    texts = [filler, f"{filler}. {passage.upper()}! {filler}", passage, None, f"{filler} {nested} {filler}"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ranges long")
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    out = contamination.remove_leaks(docs, bench)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got.keys() == {0, 1, 3, 4}
    assert got[0] == filler and got[3] is None
    assert got[1] == f"{filler}. {contamination.GAP}! {filler}"
    assert contamination.with_leaks(out, bench).where("found.n_hit > 0").count() == 0
