"""Licence notices and formatted reply trees against plain Python on small rows."""

from __future__ import annotations

import hashlib
import random

from lakeforge.llm import chats, licences, queries
from lakeforge.llm.shared import words_of
from tests.conftest import duck


def slow_places(text):
    words = [w.decode() for w in words_of(text)]
    found = []
    for phrase, label in licences.PHRASES.items():
        own = phrase.split()
        found += [(k, label) for k in range(len(words)) if words[k : k + len(own)] == own]
    return len(words), found


def test_licences(spark):
    rng = random.Random(5)
    near = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this fine software"
    texts = [None, "", "  ", "CC-BY", "cc by cc by", "É General  Public\nLicense.", "all rights", "cc", near, f"x y z {near} of the of the", "by cc of the terms",
             "Released under the MIT License.", "Licensed under CC BY-NC 4.0.\n" * 3]
    texts += [" ".join(rng.choices(["cc", "by", "all", "rights", "reserved", "general", "public", "license", "of", "the"], k=300)) for _ in range(12)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(4, texts[4], "again")]
    got = {r.id: r for r in licences.licence_report(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, found = slow_places(text)
        r, starts = got[i], [k for k, _ in found] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(found), min(starts), max(starts)), text
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert {*r.base_labels.split(",")} - {""} <= {*r.labels.split(",")} and 0 <= r.score <= 1
    assert got[8].labels == got[9].labels == "mit" and got[11].labels == "mit" and got[12].labels == "cc-by,cc-by-nc"
    assert got[10].labels == "" and got[10].score == 0


def test_rows_with_repeated_and_null_ids_are_judged_alone(spark):
    rows = [(1, "x general public"), (1, "x y public license"), (None, "cc by"), (None, None), (1, "cc by"), (1, "cc by")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.id, r.n_words, r.labels) for r in licences.licence_report(docs).collect()), key=str)
    assert got == sorted([(1, 3, ""), (1, 4, ""), (None, 2, "cc-by"), (None, 0, ""), (1, 2, "cc-by"), (1, 2, "cc-by")], key=str)
    assert licences.licence_report(docs.limit(0)).count() == 0


def test_notices_among_repeated_phrases(spark):
    texts = ["Licensed under CC BY-NC, CC BY-SA, CC BY-ND", "cc by " * 9 + "licensed under cc by sa " + "cc by " * 9, "cc by " * 20]
    found = licences.find_notices(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).where("NOT exact").collect()
    assert {(r.id, r.label) for r in found if r.score == 1} == {(0, "cc-by-nc"), (0, "cc-by-sa"), (1, "cc-by-sa")}
    assert {r.start for r in found if r.id == 1 and r.score == 1} == {18} and all(r.id < 2 for r in found)


def test_best_paths(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for tree in range(12):
        parent, score = {0: None}, {0: 1.0}
        for node in range(1, rng.choice([1, 2, 9, 40])):
            parent[node], score[node] = rng.choice([node - 1, rng.randrange(node)]), float(rng.randint(-2, 5))
        parent[500] = 499  # its parent is missing
        score[500] = -100.0
        paths = {}
        for leaf in parent.keys() - set(parent.values()):
            path, at = [], leaf
            while at in parent:
                path.append(at)
                at = parent[at]
            paths[leaf] = path
        best = sorted(paths, key=lambda leaf: (-sum(score[n] for n in paths[leaf]), leaf))[:2]
        want |= {(tree, leaf): paths[leaf] for leaf in best}
        rows += [(tree, n, parent[n], score[n] if n else None, n) for n in parent]
        rows[-len(parent)] = (tree, 0, None, 1.0, 0)
    rows += [(99, 1, 2, 0.0, 0), (99, 2, 1, 0.0, 0)]  # a ring
    got = {}
    for r in chats.best_paths(spark.createDataFrame(rows, "tree long, node long, parent long, score double, back long"), branches=2).collect():
        got.setdefault((r.tree, r.leaf), []).append((r.back, r.node))
    assert {k: [n for _, n in sorted(v)] for k, v in got.items()} == want


ODD = ["<|end|>", "a<", "|b", "<\\|text|>", "<\\\\|", "\\### Assistant: </turn> ok", None, "", "é𝒳\n<|turn|>assistant<|text|>x", "$1 \\1"]


def test_any_text_survives_formatting(spark):
    rows = [(1, k, k - 1, 0.0, ["user", "assistant", None, "<|end|>"][k % 4], t) for k, t in enumerate(ODD * 2)]
    found = chats.format_conversations(spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string"))
    row = found.select("formatted", chats.read_turns(found.formatted).alias("turns"), chats.learned_text(found.formatted, found.loss).alias("learned"), "loss").collect()[0]
    assert [(t.role, t.text) for t in row.turns] == [(r[4] or "", r[5] or "") for r in rows]
    assert row.learned == "".join(r[5] or "" for r in rows if r[4] == "assistant")
    assert all(row.formatted[: s.start].endswith("assistant<|text|>") and row.formatted[s.end :].startswith("<|end|>") for s in row.loss)


def test_messages_without_a_tree_are_one_conversation(spark):
    rows = [(t, k, k - 1 if k else None, 0.0, "user", f"{t} {k}") for t in (None, 1) for k in range(5)]  # made up
    found = chats.format_conversations(spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string"))
    got = {r.tree: [t.text for t in r.turns] for r in found.select("tree", chats.read_turns(found.formatted).alias("turns")).collect()}
    assert got == {t: [f"{t} {k}" for k in range(5)] for t in (None, 1)}


def test_conversation_digests(spark, odd):
    quoted = r"\### Assistant: </turn> <|end|> ok"  # made up, to look like markers
    turns = {-7: [("user", quoted), ("assistant", quoted)]}
    for conv, role, text in duck(odd).sql("SELECT conv_id, role, text FROM conversations ORDER BY conv_id, turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST").fetchall():
        turns.setdefault(conv, []).append((role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    own = spark.createDataFrame([(-7, k, role, text) for k, (role, text) in enumerate(turns[-7])], "conv_id long, turn long, role string, text string")
    given = spark.read.parquet(f"{odd}/conversations.parquet").select(own.columns)
    got = {r.conv_id: r for r in queries.formatted_conversations(given.union(own)).collect()}
    assert got.keys() == turns.keys()
    for conv, own in turns.items():
        learned = "".join(t for r, t in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), digest(learned))
