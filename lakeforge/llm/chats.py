"""Training conversations from reply trees.

Messages that answer one message branch off from it.  Self-joins that double their reach find the
score of every path from a root, the best leaves of each tree are chosen, and the same joins read
backwards give the messages on the way to them.  Each chosen path becomes one text:

    <|turn|>role<|text|>message<|end|> ...

Anything in a message or role that looks like a marker gets a backslash, and loses it when read
back, so any text survives.  ``loss`` lists where the assistant's messages stand in the text.

Built from DataFrame functions alone.  Null roles, texts and scores count as empty and 0; a parent
that is missing makes its replies roots; replies that answer each other in a ring are left out.
Messages whose tree is null form one tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.shared import kept

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``<|`` becomes ``<\\|``, and with backslashes between, one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, node, back): the messages on the ``branches`` best paths of each tree.

    ``messages`` has tree, node (unique in its tree), parent and score.  A path scores the sum of
    its messages; ties go to the smaller leaf.  ``back`` counts from the leaf, which is 0."""
    # Inside a struct a null tree equals itself, so joins keep its messages.
    rows = kept(messages.select(F.struct("tree").alias("tree"), "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")), "messages")
    known = rows.select("tree", F.col("node").alias("up"))
    state = kept(rows.withColumnRenamed("parent", "up").join(known.withColumn("there", F.lit(True)), ["tree", "up"], "left").select(
        "tree", "node", F.when(F.col("there"), F.col("up")).alias("up"), "score"
    ), "paths")
    leaves = state.select("tree", "node").join(state.select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    # After k joins ``up`` lies 2**k messages higher and ``score`` sums all below it; who has reached a root is done.
    done, left = state.where("up IS NULL"), state.where("up IS NOT NULL")
    jumps, count = [], rows.count()
    while not left.isEmpty() and 2 ** len(jumps) <= count:
        jumps.append(left.select("tree", "node", "up"))
        above = done.union(left).select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        state = kept(left.join(above, ["tree", "up"]).select("tree", "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score")), "paths")
        done, left = done.union(state.where("up IS NULL").select(done.columns)), state.where("up IS NOT NULL").select(left.columns)
    ends = done.join(leaves, ["tree", "node"])
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "node"))
    paths = ends.withColumn("rank", rank).where(F.col("rank") <= branches).select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("back"))
    for k, jump in reversed([*enumerate(jumps)]):  # the longest first, so that the rows double up to the path's length
        here, higher = F.struct("node", "back"), F.struct(F.col("up").alias("node"), (F.col("back") + 2**k).alias("back"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, higher))
        paths = paths.join(jump, ["tree", "node"], "left").select("tree", "leaf", F.explode(both).alias("at")).select("tree", "leaf", "at.*")
    return paths.select("tree.tree", "leaf", "node", "back")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, formatted, loss) for the best paths; ``loss`` holds start and end in code points.

    ``messages`` has tree, node, parent, score, role and text."""
    texts = messages.select(F.struct("tree").alias("tree"), "node", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    head, body = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)), escape(F.col("text"))
    turns = best_paths(messages, branches).withColumn("tree", F.struct("tree")).join(texts, ["tree", "node"]).select(
        "tree", "leaf", "back", F.concat(head, body, F.lit(END)).alias("piece"), F.length(head).alias("head"), F.length(body).alias("body"),
        (F.col("role") == LEARNED_ROLE).alias("learned"),
    )
    upto = F.sum(F.length("piece")).over(Window.partitionBy("tree", "leaf").orderBy(F.desc("back")))
    start = (F.col("upto") - F.length("piece") + F.col("head")).cast("int")
    placed = turns.withColumn("upto", upto).select(
        "tree", "leaf", F.struct("upto", "piece", "learned", start.alias("start"), (start + F.col("body")).alias("end")).alias("turn")
    )
    grouped = placed.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    learned = F.transform(F.filter("turns", lambda t: t.learned), lambda t: F.struct(t.start.alias("start"), t.end.alias("end")))
    return grouped.select("tree.tree", "leaf", F.array_join("turns.piece", "").alias("formatted"), learned.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>>: the turns of a formatted conversation, as they were before."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(pieces, turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s.start + 1, s.end - s.start))), "")
