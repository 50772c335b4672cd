"""Licence notices in texts, found by diagonal voting over word pairs.

Each pair of neighbouring words of a text is joined by hash to the places of the same pair in the
known notices.  Hits of one notice with the same offset (text place minus notice place) lie on
one diagonal, and each is a vote.  Neighbouring diagonals are merged, as a word put in or left out
moves the rest of a notice by one.  A merged span counts if it is about as long as the notice and
holds enough of its pairs.  In a longer one, where repeated phrases chain up, each diagonal is judged
with its close neighbours alone.  Short phrases must stand word for word.

Built from DataFrame functions alone.  Words are runs of ASCII letters and digits and of all
characters beyond ASCII, lower-cased.  Null texts have no words.  A report judges each row by its own
text, also where ids are null or repeat; ``find_notices`` alone takes the rows of one id as one text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 3  # diagonals at most this far apart are merged
COVERED = 0.8  # share of a notice's word pairs that its span must hold

# Phrases that count only word for word, with the label of each.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Opening words of common licence notices; a text may differ from them a little.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "this work is dedicated to the public domain": "public-domain",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
}

# Every ASCII character that belongs to no word.
_OUTSIDE = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """The words of a text; one empty string if it has none."""
    return F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_OUTSIDE)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def pairs_of(words: str) -> Column:
    """For each word of an array column the hash of it and the next (of the last word alone, which no notice has)."""
    return F.transform(words, lambda word, k: F.xxhash64(word, F.get(words, k + 1)))


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(template, label, exact, pairs, place, pair) for each word pair of each phrase and notice."""
    rows = [(text.split(), label, exact) for known, exact in ((phrases, True), (notices, False)) for text, label in known.items()]
    if any(not 2 <= len(words) <= 64 for words, _, _ in rows):
        raise ValueError("phrases and notices have 2 to 64 words")
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "template int, words array<string>, label string, exact boolean")
    pairs = table.select("template", "label", "exact", (F.size("words") - 1).alias("pairs"), F.posexplode(pairs_of("words")).alias("place", "pair"))
    return pairs.where("place < pairs")


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
                 notices: dict[str, str] = NOTICES) -> DataFrame:
    """(id, label, exact, start, score): one row for each notice found, with its first word's place (from 0)."""
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    places = words.select("id", F.posexplode(pairs_of("words")).alias("at", "pair"))
    known = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))  # some hundred rows, set by the arguments
    hits = places.join(known, "pair")
    # The places of a notice that hit are bits of one number, so a repeated row adds no votes.
    votes = hits.groupBy("id", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.expr("bit_or(shiftleft(1L, place))").alias("hit"), *(F.first(c).alias(c) for c in ("label", "exact", "pairs"))
    )
    own = Window.partitionBy("id", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(own) > NEIGHBOURS, F.lit(True))
    inexact = votes.where("NOT exact").withColumn("starts", far.cast("int")).withColumn("span", F.sum("starts").over(own))
    close = F.bit_or("hit").over(own.rangeBetween(-NEIGHBOURS, NEIGHBOURS))
    rank = F.struct(F.bit_count("close").alias("votes"), F.bit_count("hit").alias("own"), (-F.col("diagonal")).alias("first"))
    inexact = inexact.withColumn("close", close).withColumn("rank", rank)
    best = F.max("rank").over(own.rangeBetween(-NEIGHBOURS, NEIGHBOURS)) == F.col("rank")  # one diagonal stands for each notice
    inexact = inexact.withColumn("best", best & (F.bit_count("close") / F.col("pairs") >= COVERED))
    place = F.struct(F.col("diagonal").alias("start"), (F.bit_count("close") / F.col("pairs")).alias("score"))
    merged = inexact.groupBy("id", "template", "span").agg(
        F.collect_list(F.when(F.col("best"), place)).alias("places"),
        F.min("diagonal").alias("start"), F.max("diagonal").alias("last"), F.bit_or("hit").alias("hit"), *(F.first(c).alias(c) for c in ("label", "pairs"))
    )
    score = F.bit_count("hit") / F.col("pairs")
    whole_span = F.when(score >= COVERED, F.array(F.struct("start", score.alias("score"))))
    verified = merged.select("id", "label", F.when(F.col("last") - F.col("start") <= F.col("pairs"), whole_span).otherwise(F.col("places")).alias("places"))
    spans = verified.select("id", "label", F.inline("places")).select("id", "label", F.lit(False).alias("exact"), F.greatest("start", F.lit(0)).alias("start"), "score")
    whole = votes.where("exact AND bit_count(hit) = pairs")
    return spans.union(whole.select("id", "label", "exact", F.col("diagonal").alias("start"), F.lit(1.0).alias("score")))


def licence_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **known) -> DataFrame:
    """One row per row of ``docs``: its number of words, where exact phrases start, and all labels."""
    words = words_of(F.col(text_col))
    own = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))  # equal only for rows with one result
    sizes = docs.select(own.alias("row"), F.when(words[0] == "", 0).otherwise(F.size(words)).cast("long").alias("n_words"))
    found = find_notices(docs.select(own.alias("row"), text_col), "row", text_col, **known).groupBy(F.col("id").alias("row")).agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    joined = sizes.join(found, "row", "left").select("row.id", *sizes.columns[1:], *found.columns[1:])
    return joined.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
