"""How differently the sources of a corpus use the terms of each language.

A source whose words differ much from those of the others may be mislabelled, generated or boiler
plate.  Tasks fold whole documents into one hash stripe for each term of a language: how many
documents hold it, and how often each source uses it.  Stripes leave a task only when it holds many,
and are merged by term; each merged stripe then gives its share of every divergence at once.

All arithmetic is exact.  A group (a language and one of its sources) gives each kept term the
chance ``p = 1 + floor(SCALE * (count + 2) / (total + 2 * terms))``, and two chances diverge by
``floor((p - q)^2 / (p + q))``.

Null texts, languages and sources count as empty text; repeated rows count each time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.shared import kept

SCALE = 1_000_000_000  # a chance of one
HELD = 200_000  # counts in a task before it hands its stripes on
CELLS = 500_000  # chances worked on at once

# Terms are runs of ASCII letters and of every character beyond ASCII; A-Z count as a-z.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


class Stripes:
    """Counts of the terms of some documents, by language and source."""

    def __init__(self):
        self.files: dict[str, Counter] = {}
        self.counts: dict[tuple[str, str], Counter] = {}
        self.held = 0

    def add(self, text: str | None, lang: str, source: str) -> None:
        terms = terms_of(text)
        files, counts = self.files.setdefault(lang, Counter()), self.counts.setdefault((lang, source), Counter())
        before = len(files) + len(counts)
        files.update(set(terms))
        counts.update(terms)
        self.held += len(files) + len(counts) - before

    def rows(self) -> Iterator[pa.RecordBatch]:
        """(lang, term, source, n): uses by each source, and where source is null the documents that hold the term."""
        for (lang, source), counts in [*(((lang, None), files) for lang, files in self.files.items()), *self.counts.items()]:
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            names = [pa.repeat(pa.scalar(x, pa.string()), len(counts)) for x in (lang, source)]
            yield pa.record_batch([names[0], terms, names[1], pa.array(list(counts.values()), pa.int64())], ["lang", "term", "source", "n"])


def merged_stripes(docs: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term, counts: array of source and n) for each term in ``min_documents`` documents of a language."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Stripes()
        for batch in batches:
            for text, lang, source in zip(*(batch[c] for c in ("text", "lang", "source"))):
                stripes.add(text.as_py(), lang.as_py(), source.as_py())
                if stripes.held > HELD:
                    yield from stripes.rows()
                    stripes = Stripes()
        yield from stripes.rows()

    folded = docs.mapInArrow(fold, "lang string, term string, source string, n long").repartition("lang", "term")
    counts = folded.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    stripes = counts.groupBy("lang", "term").agg(
        F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("files"),
        F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n"))).alias("counts"),
    )
    return stripes.where(F.col("files") >= min_documents).select("lang", "term", "counts")


def chances(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Exact chances: the division takes three digits at a time, so that no count is too large for it."""
    rest, whole = counts + 2, total + 2 * terms
    found = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest = rest % whole
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Audit:
    """Divergences of the sources of one language, summed over the stripes seen so far."""

    def __init__(self, totals: dict[str, int], terms: int, top: int):
        self.sources, self.terms, self.top = sorted(totals), terms, top
        self.place = {source: i for i, source in enumerate(self.sources)}
        self.totals = np.array([totals[s] for s in self.sources], np.int64)
        self.between = np.zeros((len(self.sources), len(self.sources)), np.int64)
        self.best: list[list[tuple[int, bytes]]] = [[] for _ in self.sources]

    def add(self, terms: list[str], counts: list[list[dict]]) -> None:
        n = np.zeros((len(terms), len(self.sources)), np.int64)
        for row, stripe in zip(n, counts):
            for entry in stripe:
                row[self.place[entry["source"]]] = entry["n"]
        p = chances(n, self.totals, self.terms)
        q = chances(n.sum(axis=1), self.totals.sum(), self.terms)
        for i in range(len(self.sources)):
            self.between[i] += divergence(p[:, i : i + 1], p).sum(axis=0)
            own = np.flatnonzero((n[:, i] > 0) & (p[:, i] > q))
            value = divergence(p[own, i], q[own])
            if len(own) > self.top:  # ties with the last one stay until their names decide
                own, value = (x[value >= np.partition(value, -self.top)[-self.top]] for x in (own, value))
            found = self.best[i] + [(-int(v), terms[k].encode()) for v, k in zip(value, own)]
            self.best[i] = sorted(found)[: self.top]

    def rows(self) -> Iterator[tuple[str, str, str, int]]:
        """(source, part, item, value)."""
        for i, source in enumerate(self.sources):
            yield from ((source, "pair", other, int(v)) for other, v in zip(self.sources, self.between[i]) if other != source)
            yield from ((source, "term", term.decode(), -value) for value, term in self.best[i])


def source_divergences(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                       min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair``: how far each other source (item) of the language is, over all kept terms.
    Part ``term``: the ``top_terms`` terms that the source uses more than the language as a whole.
    Kept are terms in at least ``min_documents`` documents of the language.  Rank 1 has the largest
    value; ties go to the lower item.  No documents give no rows.

    The list of sources and their sizes is sent to all tasks; the result has a row for each pair of them."""
    spark = docs.sparkSession
    docs = docs.select(F.col(text_col).alias("text"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))))
    stripes = kept(merged_stripes(docs, min_documents), "stripes")
    uses = stripes.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = kept(docs.select("lang", "source").distinct().join(uses, ["lang", "source"], "left"), "source-sizes")
    terms = {r["lang"]: r["count"] for r in stripes.groupBy("lang").count().collect()}
    totals: dict[str, dict[str, int]] = {}
    for r in groups.collect():
        totals.setdefault(r.lang, {})[r.source] = r.total or 0
    shared = spark.sparkContext.broadcast((totals, terms))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, terms = shared.value
        audits: dict[str, Audit] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                audit = audits.setdefault(lang, Audit(totals[lang], terms[lang], top_terms))
                part = batch.filter(pc.equal(batch["lang"], lang))
                step = max(1, CELLS // len(audit.sources))
                for at in range(0, len(part), step):
                    piece = part.slice(at, step)
                    audit.add(piece["term"].to_pylist(), piece["counts"].to_pylist())
        for lang, audit in audits.items():
            rows = list(audit.rows())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.string(), pa.int64()))] if rows else None
            if columns:
                yield pa.record_batch([pa.repeat(pa.scalar(lang, pa.string()), len(rows)), *columns], ["lang", "source", "part", "item", "value"])

    schema = "lang string, source string, part string, item string, value long"
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    found = stripes.mapInArrow(compare, schema).union(pairs)  # languages without kept terms have pairs too
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
