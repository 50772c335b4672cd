"""Near-duplicate documents by SimHash, found with ball hashing that meets in the middle.

A fingerprint has a bit set where more than half of the text's shingles do.  Every distinct
fingerprint is sent to all 64-bit words within half of the allowed distance; two fingerprints
within that distance meet at a word between them.  All that meet at one word are then linked to
one of them, so a word with many fingerprints gives few links, and copies of a text count once."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeforge.llm.components import components
from lakeforge.llm.shared import kept

SEED = 42
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's shingles of ``shingle`` words (all its words if fewer), repeats included.

    A-Z count as a-z; words end at white space.  Texts without words, and null, give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), itertools.repeat(SEED)), np.uint64, count)
    # Add up to 255 hashes at once with a byte for each bit: lane j of shift k counts bit 8j + k.
    padded = np.append(hashes, np.zeros(-count % 255, np.uint64)).reshape(-1, 255)
    lanes = np.stack([((padded >> k) & _LANES).sum(axis=1, dtype=np.uint64) for k in _SHIFTS], axis=1)
    counts = lanes.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits((2 * counts > count).T.reshape(64), bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed 64-bit number."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return run(text)


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints (column ``print``, distinct) within ``distance`` bits.

    Fingerprints send themselves as far as half the distance, rounded up; those within half of it
    rounded down are anchors.  All that meet at a word lie within the distance of its anchors, so
    a link to the smallest anchor stands for them all.  Each link is checked."""
    reach, near = -(-distance // 2), distance // 2
    flips = []
    for n in range(reach + 1):
        for bits in itertools.combinations(range(64), n):
            mask = sum(1 << b for b in bits)
            signed = F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")
            flips.append(F.struct(signed.alias("mask"), F.lit(n <= near).alias("anchors")))
    sent = prints.select("print", F.explode(F.array(*flips)).alias("flip")).select(
        F.col("print").bitwiseXOR(F.col("flip.mask")).alias("word"), "print", F.when(F.col("flip.anchors"), F.col("print")).alias("anchor")
    )
    met = sent.withColumn("anchor", F.min("anchor").over(Window.partitionBy("word"))).where("anchor <> print")
    close = met.where(F.bit_count(F.col("anchor").bitwiseXOR(F.col("print"))) <= distance)
    return close.select(F.least("anchor", "print").alias("a"), F.greatest("anchor", "print").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """(id, fingerprint, component) for each row: the component is the smallest id within reach.

    Documents are linked if their fingerprints differ in ``distance`` bits or fewer, directly or
    through others.  Rows without a text or words share fingerprint 0.  A null id is no component
    unless all ids in reach are null; rows that repeat an id are linked by their texts like others."""
    prints = kept(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("least"))
    roots = components(links(distinct.select("print"), distance))
    named = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = kept(named, "fingerprint-roots")
    least = named.groupBy("root").agg(F.min("least").alias("component"))
    found = named.join(least, "root").select("print", "component")
    return prints.join(found, "print").select("id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component")
