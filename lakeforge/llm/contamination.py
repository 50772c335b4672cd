"""Benchmark passages inside training documents, found with a suffix automaton of the test items.

The automaton accepts every run of words of the items.  Streaming a document's words through it
keeps the length of the longest run that ends at each word; where that reaches ``window`` words
(or a whole item that is shorter), those words are a leak.  Items are taken in blocks of bounded
size, each sent to all tasks, so any number of items fits; every block meets every document.  The
documents are scanned where they lie and never shuffled; time is linear in their words.

Null texts have no words.  Items without words never match; repeated items each count under
their own id, and an item without an id counts as the empty id."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.shared import kept, spaced, words_of

BLOCK_WORDS = 200_000  # words of items in one automaton (some 100 MB in a task)
GAP = " … "  # stands for removed words, so that what remains does not join to a new passage


class ItemAutomaton:
    """Suffix automaton over the words of some items, with the items that each state occurs in."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.item = [-1], [0], [-1]
        self.names = [name for name, _ in items]
        self.shortest = min((len(words) for _, words in items), default=window)
        self.shortest = min(self.shortest, window)
        last = 0
        spelled = []
        for k, (_, words) in enumerate(items):
            spelled.append([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
            for symbol in (*spelled[-1], -1 - k):  # the end mark keeps runs inside their item
                last = self._extend(last, symbol, k)
        self.children: list[list[int]] = [[] for _ in self.link]
        for state, up in enumerate(self.link[1:], 1):
            self.children[up].append(state)
        self.whole: dict[int, list[tuple[int, int]]] = {}  # state: (length, item) of short items that end there
        for k, symbols in enumerate(spelled):
            if len(symbols) < window:
                state = 0
                for symbol in symbols:
                    state = self.next[state][symbol]
                self.whole.setdefault(state, []).append((len(symbols), k))
        # The shortest run that still holds a window, and the next state where short items end, on
        # the way from each state to the root; a walk needs no more of that way.
        self.top, self.ending = [0] * len(self.link), [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            self.top[state] = self.top[up] if self.length[up] >= window else state
            self.ending[state] = state if state in self.whole else self.ending[up]
        self.seen: dict[int, frozenset[int]] = {}

    def _add(self, length: int, following: dict[int, int], link: int, item: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.item.append(item)
        return len(self.link) - 1

    def _extend(self, last: int, symbol: int, item: int) -> int:
        new = self._add(self.length[last] + 1, {}, 0, item)
        at = last
        while at >= 0 and symbol not in self.next[at]:
            self.next[at][symbol] = new
            at = self.link[at]
        if at >= 0:
            after = self.next[at][symbol]
            if self.length[after] != self.length[at] + 1:  # only the shorter runs of that state end here too
                split = self._add(self.length[at] + 1, dict(self.next[after]), self.link[after], -1)
                while at >= 0 and self.next[at].get(symbol) == after:
                    self.next[at][symbol] = split
                    at = self.link[at]
                self.link[after] = after = split
            self.link[new] = after
        return new

    def items_of(self, state: int) -> frozenset[int]:
        """The items in which the state's runs occur."""
        if state not in self.seen:
            found, todo = set(), [state]
            while todo:
                at = todo.pop()
                found.add(self.item[at])
                todo += self.children[at]
            self.seen[state] = frozenset(found - {-1})
        return self.seen[state]

    def leaks(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges (start, end) that lie in occurrences of windows, apart and in order; their items."""
        symbols = np.fromiter((self.vocabulary.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], symbols >= 0, [0]])))
        ranges: list[tuple[int, int]] = []
        items: set[int] = set()
        tops: set[int] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:  # shorter runs of known words hold no window
                self._walk(symbols[start:end].tolist(), start, ranges, items, tops)
        return ranges, items.union(*map(self.items_of, tops))

    def _walk(self, symbols: list[int], offset: int, ranges: list[tuple[int, int]], items: set[int], tops: set[int]) -> None:
        state = matched = 0
        following, link, length, whole = self.next, self.link, self.length, self.whole
        for end, symbol in enumerate(symbols, offset + 1):
            while state and symbol not in following[state]:
                state = link[state]
                matched = length[state]
            if symbol in following[state]:
                state = following[state][symbol]
                matched += 1
            longest = 0
            if matched >= self.window:
                longest = matched
                tops.add(self.top[state])
            at = self.ending[state]
            while at:
                for size, item in whole[at]:
                    if size <= matched:
                        longest = max(longest, size)
                        items.add(item)
                at = self.ending[link[at]]
            if longest:
                start = end - longest
                while ranges and ranges[-1][1] >= start:
                    start = min(start, ranges.pop()[0])
                ranges.append((start, end))


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items that have words, in blocks of about ``block_words`` words (one item at least)."""
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    block, size = [], 0
    for row in rows.orderBy("id", "text").toLocalIterator():
        if words := words_of(row.text):
            if block and size + len(words) > block_words:
                yield block
                block, size = [], 0
            block.append((row.id, words))
            size += len(words)
    yield block


FOUND = "struct<n_words: long, n_hit: long, ranges: array<struct<start: int, end: int>>, items: array<string>>"
_RANGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("ranges", _RANGES), ("items", pa.list_(pa.string()))])


def united(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order and apart; those that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _scan(shared: Broadcast[ItemAutomaton], text: Column, found: Column) -> Column:
    """Leaks of one block of items, added to those ``found`` before."""

    @F.arrow_udf(FOUND)
    def run(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton, out = shared.value, []
        for text, found in zip(texts, before):
            words, found = words_of(text.as_py()), found.as_py()
            ranges, items = automaton.leaks(words)
            names = {automaton.names[i] for i in items}
            if found:
                ranges = united(ranges + [(r["start"], r["end"]) for r in found["ranges"]])
                names.update(found["items"])
            hit = sum(end - start for start, end in ranges)
            out.append({"n_words": len(words), "n_hit": hit, "ranges": [{"start": a, "end": b} for a, b in ranges], "items": sorted(names)})
        return pa.array(out, _FOUND)

    return run.asNondeterministic()(text, found)  # else the optimizer may scan again wherever the leaks are used


def with_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc, found): every row of ``docs`` and the leaks in its text.

    ``found`` holds n_words, n_hit, ranges (start and end word of each leak, by start) and items
    (sorted ids).  Each row is judged by its own text, also where ids are null or repeat.  With more
    than one block of items the rows are written after each block and read again for the next."""
    spark = docs.sparkSession
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.lit(None).cast(FOUND).alias("found"))
    for number, block in enumerate(item_blocks(items, item_id_col, item_text_col, block_words)):
        rows = kept(rows, "leaks") if number else rows
        found = _scan(spark.sparkContext.broadcast(ItemAutomaton(block, window)), F.col("doc")[text_col], F.col("found"))
        rows = rows.select("doc", found.alias("found"))
    return rows


_WORD = re.compile(rb"[^ ]+")


def without_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text with the given ranges of words replaced by a gap mark."""
    places = [m.span() for m in _WORD.finditer(spaced(text))]
    raw, parts, at = text.encode(), [], 0
    for start, end in ranges:
        first, last = places[start][0], places[end - 1][1]
        if last > at:
            parts += [raw[at:first], GAP.encode()] if first > at or not parts else []
            at = last
    return b"".join([*parts, raw[at:]]).decode()


def remove_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", most_covered: float = 0.5, **columns) -> DataFrame:
    """``docs`` with leaked passages cut out of the texts; documents that are leaked in more than
    ``most_covered`` of their words go.  Other documents stay exactly as they are."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), ranges.to_pylist())
        return pa.array([without_ranges(t, [(r["start"], r["end"]) for r in rs]) if t and rs else t for t, rs in rows], pa.string())

    text, found = F.col("doc")[text_col], F.col("found")
    stay = with_leaks(docs, items, text_col, **columns).where(found.n_hit <= most_covered * found.n_words)
    cleaned = F.when(found.n_hit > 0, cut(text, found.ranges)).otherwise(text)
    return stay.select(F.col("doc").withField(text_col, cleaned).alias("doc")).select("doc.*")
