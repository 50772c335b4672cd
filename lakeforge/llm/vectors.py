"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

Clusters of about equal size are learned from a bounded sample; their centres fit in memory and
are searched through a neighbour graph.  Every vector is posted to its closest cluster and, near a
boundary, to others about as close.  A query reads the lists whose centres are not much farther
than the closest, or than its nearest in the sample, so few in dense regions and many where nothing
is near.  In large tables each list is divided once more, by what is left of a vector after its centre
is taken away; the codes for that come from the same sample, and their number grows with the table.

The sample only tells a query how good its results must be.  A query that finds too few then reads every
list that can hold one: no list farther from it than its radius allows.  ``exact`` does so for all queries.
Scores are exact.

Adding one component to the stored vectors gives them all the same length, which turns the largest
inner product into the smallest distance.  Vectors that are null, zero, or hold null or non-finite
components take no part, nor do those whose length differs from most."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.shared import kept

SAMPLE = 20_000  # vectors that clusters are learned from, and that give each query its first bound
LIST_ROWS = 500  # vectors in a list, or in each part of a divided one, on average
COPIES, BOUNDARY = 4, 1.1  # a vector is posted to at most so many lists, this much farther than the closest
WIDTH, GROWTH = 64, 4  # a query may read so many lists, or GROWTH times the root of their number if that is more
PRUNE = 1.25  # lists this much farther than the closest are read
BLOCK = 4_000  # vectors or queries of one list that meet in one task; larger lists are split


def balanced_centres(x: np.ndarray, most: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of clusters of at most ``most`` rows, split in two again and again; then settled together."""
    todo, centres = [x], []
    while todo:
        part = todo.pop()
        if len(part) <= most or np.ptp(part, axis=0).max() < 1e-6:
            centres.append(part.mean(axis=0))
            continue
        a, b = part[rng.choice(len(part), 2, replace=False)]
        for _ in range(6):
            side = part @ (b - a) > (b @ b - a @ a) / 2
            if side.all() or not side.any():
                break
            a, b = part[~side].mean(axis=0), part[side].mean(axis=0)
        lean = part @ (b - a)
        side = lean > (b @ b - a @ a) / 2
        if min(side.sum(), (~side).sum()) < len(part) / 8:  # too uneven: cut in the middle
            side = np.zeros(len(part), bool)
            side[np.argsort(lean, kind="stable")[len(part) // 2 :]] = True
        todo += [part[side], part[~side]]
    centres = np.stack(centres)
    for _ in range(3):
        near = np.concatenate([(x[i : i + 4096] @ centres.T - (centres**2).sum(1) / 2).argmax(1) for i in range(0, len(x), 4096)])
        sums, sizes = np.zeros_like(centres), np.bincount(near, minlength=len(centres))
        np.add.at(sums, near, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres.astype(np.float32)


@dataclass
class ListIndex:
    """Centres of the lists, their neighbour graph, the codes that divide each list, and the sample with its ids."""

    centres: np.ndarray
    graph: np.ndarray
    codes: np.ndarray
    longest: float
    sample: np.ndarray
    ids: np.ndarray

    @classmethod
    def learn(cls, x: np.ndarray, ids: np.ndarray, longest: float, lists: int, codes: int = 1, seed: int = 5) -> ListIndex:
        rng = np.random.default_rng(seed)
        level = cls.level(x, longest)
        centres = balanced_centres(level, max(1, -(-len(x) // lists)), rng)
        degree = min(24, len(centres))
        near = np.concatenate([np.argsort(cls._distances(centres[i : i + 512], centres), axis=1)[:, :degree] for i in range(0, len(centres), 512)])
        far = rng.integers(0, len(centres), (len(centres), 8))  # long links lead from one region to the next
        own = np.concatenate([cls._distances(level[i : i + 4096], centres).argmin(axis=1) for i in range(0, len(level), 4096)])
        parts = balanced_centres(level - centres[own], -(-len(x) // codes), rng) if codes > 1 else np.zeros((1, level.shape[1]), np.float32)
        return cls(centres, np.hstack([near, far]), parts, longest, x, ids)

    @staticmethod
    def level(x: np.ndarray, longest: float) -> np.ndarray:
        """The vectors with one more component that gives them all the length ``longest``."""
        return np.hstack([x, np.sqrt(np.maximum(0, longest**2 - (x**2).sum(axis=1, keepdims=True)))]).astype(np.float32)

    @staticmethod
    def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.maximum(0, (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T)

    def search(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row up to ``width`` close centres and their distances, closest first.

        All rows walk the graph at once: each opens its closest unopened centre, until none is left."""
        width = min(width, len(self.centres))
        rows = np.arange(len(x))[:, None]
        start = np.linspace(0, len(self.centres) - 1, width).astype(int)
        pool = np.tile(start, (len(x), 1))
        distance = self._distances(x, self.centres[start])
        opened = np.zeros((len(x), len(self.centres)), bool)
        seen = opened.copy()
        seen[:, start] = True
        while True:
            closed = np.where(opened[rows, pool], np.inf, distance)
            at = closed.argmin(axis=1)
            live = np.flatnonzero(np.isfinite(closed[rows[:, 0], at]))
            if not len(live):
                order = np.argsort(distance, axis=1, kind="stable")
                return pool[rows, order], np.sqrt(distance[rows, order])
            here = pool[live, at[live]]
            opened[live, here] = True
            new = self.graph[here]
            gap = ((x[live, None] - self.centres[new]) ** 2).sum(axis=2)
            gap[seen[live[:, None], new]] = np.inf
            seen[live[:, None], new] = True
            both, far = np.hstack([pool[live], new]), np.hstack([distance[live], gap])
            repeated = np.sort(new, axis=1)
            if (repeated[:, 1:] == repeated[:, :-1]).any():  # a centre that is linked twice counts once
                order = np.argsort(new, axis=1, kind="stable")
                again = np.zeros_like(new, bool)
                np.put_along_axis(again, order[:, 1:], np.diff(np.take_along_axis(new, order, 1), axis=1) == 0, 1)
                far[:, pool.shape[1] :][again] = np.inf
            best = np.argpartition(far, width - 1, axis=1)[:, :width]
            pool[live], distance[live] = np.take_along_axis(both, best, 1), np.take_along_axis(far, best, 1)

    def lists_of(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, list, code, distance from the centre) for each list that a row is posted to."""
        level = self.level(x, self.longest)
        found, distance = self.search(level, 4 * COPIES)
        row, k = np.nonzero(distance[:, :COPIES] <= BOUNDARY * distance[:, :1] + 1e-6)
        lists = found[row, k]
        return row, lists, self._distances(level[row] - self.centres[lists], self.codes).argmin(axis=1), distance[row, k]

    def _asked(self, x: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Queries as points among the stored vectors, and how far from them a score of ``least`` can be."""
        norm = np.linalg.norm(x, axis=1)
        level = np.hstack([x * (self.longest / norm)[:, None], np.zeros((len(x), 1))]).astype(np.float32)
        return level, np.sqrt(np.maximum(0, 2 * self.longest**2 - 2 * self.longest * least / norm))

    @staticmethod
    def _most(lists: int) -> int:
        return min(lists, max(WIDTH, int(GROWTH * lists**0.5)))

    def lists_for(self, x: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, list, code) for each part of a list that a query reads, if its results reach the score ``least``."""
        level, reach = self._asked(x, least)
        near, distance = self.search(level, self._most(len(self.centres)))
        row, k = np.nonzero(distance <= np.maximum(PRUNE * distance[:, 0], reach)[:, None] + 1e-6)
        lists, found = near[row, k], []
        for i in range(0, len(row), 2048):
            asks, part = row[i : i + 2048], lists[i : i + 2048]
            distance = np.sqrt(self._distances(level[asks] - self.centres[part], self.codes))
            most = self._most(len(self.codes))
            close = np.argpartition(distance, most - 1, axis=1)[:, :most]
            limit = np.maximum(PRUNE * distance.min(axis=1), reach[asks]) + 1e-6
            at, k = np.nonzero(np.take_along_axis(distance, close, 1) <= limit[:, None])
            found.append((asks[at], part[at], close[at, k]))
        return tuple(np.concatenate(c) for c in zip(*found))

    def every_list_for(self, x: np.ndarray, least: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) for each list that can hold a score of ``least`` or more, given the radius of each."""
        level, reach = self._asked(x, least)
        slack = 1e-3 * self.longest  # far above the error of distances in single precision
        return np.nonzero(np.sqrt(self._distances(level, self.centres)) - radii <= reach[:, None] + slack)

    def least_scores(self, x: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
        """The score of each query's ``k``-th nearest in the sample, itself left out; minus infinity if there are fewer."""
        found = []
        for i in range(0, len(x), 256):
            scores = x[i : i + 256] @ self.sample.T
            scores[self.ids == names[i : i + 256, None]] = -np.inf
            found.append(np.partition(scores, -k, axis=1)[:, -k] if k <= scores.shape[1] else np.full(len(scores), -np.inf))
        return np.concatenate(found)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _postings(part: pa.RecordBatch, query: bool, row: np.ndarray, lists: np.ndarray, codes: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    own = part.take(pa.array(row))
    columns = [own["id"], own["vector"], pa.array(np.full(len(row), query)), pa.array(lists, pa.int32()), pa.array(codes, pa.int32()), pa.array(bound, pa.float64())]
    return pa.record_batch(columns, POSTING.names)


# ``bound`` is a query's least score, and a stored vector's distance from the centre of its list.
POSTING = pa.schema([("id", pa.int64()), ("vector", pa.list_(pa.float64())), ("query", pa.bool_()), ("list", pa.int32()), ("code", pa.int32()), ("bound", pa.float64())])
POSTING_COLUMNS = "id long, vector array<double>, query boolean, list int, code int, bound double"


def _compared(posted: DataFrame, k: int) -> DataFrame:
    """(query, id, score) of up to ``k`` vectors for each query and part of a list.

    A part with more vectors or queries than a task should hold is split; each piece of one meets each piece of the other."""
    counts = posted.groupBy("list", "code").agg(F.count_if(~F.col("query")).alias("v"), F.count_if("query").alias("q")).where("q > 0 AND v > 0")
    parts = counts.select("list", "code", F.ceil(F.col("v") / BLOCK).cast("int").alias("v"), F.ceil(F.col("q") / BLOCK).cast("int").alias("q"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("query"), F.col("q")).otherwise(F.col("v"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("query"), F.col("v")).otherwise(F.col("q")) - 1)
    dealt = posted.join(parts, ["list", "code"]).withColumn("own", own).withColumn("other", F.explode(others))
    dealt = dealt.withColumn("block", F.when(F.col("query"), F.struct(F.col("own").alias("q"), F.col("other").alias("v"))).otherwise(F.struct(F.col("other").alias("q"), F.col("own").alias("v"))))

    def compare(block: pa.Table) -> pa.Table:
        asks = block["query"].to_numpy()
        ids, bound = block["id"].to_numpy(), block["bound"].to_numpy()[asks]
        x = _matrix(block["vector"].combine_chunks())
        v, q, names, own = x[~asks], x[asks], ids[~asks], ids[asks]
        found = []
        for i in range(0, len(q), 256):
            scores = q[i : i + 256] @ v.T
            scores[names == own[i : i + 256, None]] = -np.inf
            least = bound[i : i + 256]
            if len(v) > k:
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            row, at = np.nonzero((scores >= least[:, None] - 1e-9 * np.abs(least[:, None])) & (scores > -np.inf))
            # Equal vectors get equal scores only if each product is summed in the same order.
            exact = np.concatenate([np.zeros(0), *((q[i + row[j : j + 9999]] * v[at[j : j + 9999]]).sum(axis=1) for j in range(0, len(row), 9999))])
            order = np.lexsort((names[at], -exact, row))
            rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            order = order[rank < k]
            found.append((own[i + row[order]], names[at[order]], exact[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query", "id", "score"), columns)))

    return dealt.groupBy("list", "code", "block").applyInArrow(compare, "query long, id long, score double")


def _ranked(close: DataFrame, k: int) -> DataFrame:
    once = close.groupBy("query", "id").agg(F.max("score").alias("score"))  # boundary vectors are found in several lists
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", exact: bool = False) -> DataFrame:
    """(query, rank, id, score): the ``k`` nearest found for each query row among all other rows.

    Rank 1 has the largest inner product; ties go to the smaller id.  With ``exact`` none is missed, at the price of reading far more lists."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return spark.createDataFrame([], "query long, rank int, id long, score double")
    rows = rows.where(F.size("vector") == most["size"])
    share = F.pmod(F.xxhash64("id", "vector"), F.lit(1_000_000_000)) < int(1_000_000_000 * min(1.0, SAMPLE / most.n)) + 1
    sample = rows.where(share).select("id", "vector").limit(2 * SAMPLE).orderBy("id").toArrow()  # the limit matters only where one row repeats very often
    lists = max(1, min(most.n // LIST_ROWS, SAMPLE // 8))
    codes = min(-(-most.n // (lists * LIST_ROWS)), SAMPLE // 8) if lists == SAMPLE // 8 else 1
    index = ListIndex.learn(_matrix(sample["vector"].combine_chunks()), sample["id"].to_numpy(), float(np.sqrt(most.longest)), lists, codes)
    shared = spark.sparkContext.broadcast(index)

    def asked(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for start in range(0, len(batch), 250):
            part = batch.slice(start, 250)
            x = _matrix(part["vector"])
            yield part, x, shared.value.least_scores(x, part["id"].to_numpy(), k)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                yield _postings(batch, False, *shared.value.lists_of(_matrix(batch["vector"])))
            for part, x, least in asked(whole.filter(whole["query"])) if not exact else ():
                row, *places = shared.value.lists_for(x, least)
                yield _postings(part, True, row, *places, least[row])

    posted = kept(rows.mapInArrow(post, POSTING_COLUMNS), "postings")
    stored = posted.where("NOT query")
    radii = np.full(len(index.centres), -np.inf)
    for r in stored.groupBy("list").agg(F.max("bound").alias("radius")).collect():  # one row for each centre
        radii[r["list"]] = r.radius

    def post_everywhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part, x, least in asked(whole):
                row, lists = shared.value.every_list_for(x, least, radii)
                yield _postings(part, True, row, lists, np.zeros(len(row)), least[row])

    asks = rows.where("query")
    if exact:
        close = None
    else:
        close = kept(_ranked(_compared(posted, k), k), "neighbours")
        full = close.groupBy("query").count().where(F.col("count") >= min(k, most.n - 1)).select(F.col("query").alias("id"))
        asks = asks.join(full, "id", "left_anti")
    everywhere = kept(asks.select("id", "vector", "query").mapInArrow(post_everywhere, POSTING_COLUMNS), "postings")
    if close is not None and everywhere.isEmpty():
        return close
    whole_lists = stored.withColumn("code", F.lit(0)).union(everywhere)
    found = _compared(whole_lists, k)
    return _ranked(found if close is None else found.union(close.select("query", "id", "score")), k)
