"""Connected components of a large edge table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.shared import kept


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long); nodes have one root if a path joins them.

    In each round every node takes the name of the neighbour (or itself) with the smallest hash,
    and the edges are renamed; names that no edge joins are roots.  A round leaves a fraction of
    the names, so few are needed, and no node's neighbours are ever gathered in one place."""
    edges = kept(edges.where("a <> b").distinct(), "edges")
    renames = []
    while not edges.isEmpty():
        order = F.xxhash64("near", F.lit(len(renames)))
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("near")), F.struct(F.col("b").alias("node"), F.col("a").alias("near")),
            F.struct(F.col("a").alias("node"), F.col("a").alias("near")), F.struct(F.col("b").alias("node"), F.col("b").alias("near")),
        )).alias("e")).select("e.*")
        best = ends.groupBy("node").agg(F.min(order).alias("h"), F.min_by("near", order).alias("name"))
        best = kept(best.select("node", "name"), "names")
        renames.append(best)
        a, b = (best.select(F.col("node").alias(x), F.col("name").alias(f"{x}_name")) for x in "ab")
        edges = edges.join(a, "a").join(b, "b").select(F.col("a_name").alias("a"), F.col("b_name").alias("b"))
        edges = kept(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    if not renames:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = renames[0].withColumnRenamed("name", "root")
    for names in renames[1:]:
        step = names.select(F.col("node").alias("root"), "name")
        found = found.join(step, "root", "left").select("node", F.coalesce("name", "root").alias("root"))
    return found
