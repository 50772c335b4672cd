"""The corpus pipeline on documents made up for the test, odd ones included."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline
from lakeforge.llm import pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def test_stages(spark):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choices(["an", "re", "the", "on", "ver", "lo"], k=rng.randint(1, 4))) for _ in range(120))
    passage, clean, copied = prose()[:200].rsplit(" ", 1)[0], prose(), prose()
    texts = {
        1: clean, 2: None, 3: "12 !!", 4: copied, 5: copied, 6: f"{prose()}\n{passage}\n{prose()}", 7: passage,
        8: f'{prose()} token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', 9: "",
    }
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, t, None if i == 1 else "en", "s", 1, "x") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "found"]
    left = {r.doc_id: r for r in docs.collect()}
    assert left.keys() == {1, 4, 6, 8}
    assert left[1].text == clean and left[4].text == copied and left[1].lang == "en"
    assert passage not in left[6].text and "04dbebab" not in left[8].text
    table = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i: pieces.decode_ids(table, x) for i, x in ids.items()} == {i: r.text for i, r in left.items()}


def test_rows_with_null_or_repeated_ids_are_judged_by_their_own_text(spark):
    rng = random.Random(6)
    prose = lambda n=120: " ".join("".join(rng.choices(["an", "re", "the", "on", "ver", "lo"], k=rng.randint(1, 4))) for _ in range(n))
    copied, clean, whole, unnamed, passage = prose(), prose(), prose(), prose(), prose(30)
    leaky, short = f"{prose()} {passage} {prose()}", prose(12)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    frame = lambda rows: spark.createDataFrame([(i, t, "en", "s", 1, "x") for i, t in rows], SCHEMA)
    once = corpus_pipeline.drop_near_duplicates(spark, frame([(1, copied), (2, copied), (2, clean), (3, whole), (3, whole), (None, unnamed), (None, unnamed), (None, copied)]), folder)
    assert sorted((r.doc_id or 0, r.text) for r in once.collect()) == sorted([(1, copied), (2, clean), (3, whole), (0, unnamed)])
    cut = corpus_pipeline.remove_benchmark_passages(spark, frame([(4, leaky), (4, short), (None, leaky), (None, clean)]), folder)
    left = sorted((r.doc_id or 0, r.text) for r in cut.collect())
    assert len(left) == 4 and (4, short) in left and (0, clean) in left and not any(passage in t for _, t in left)


def test_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
