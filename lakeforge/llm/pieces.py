"""SentencePiece BPE encoding and decoding as vectorised merge rounds.

A BPE encoder joins, again and again, the adjacent pair of symbols whose piece has the best
score, the leftmost first.  No piece of a word vocabulary reaches over a word boundary, so
every word can be merged by itself.  Here all distinct words of a batch lie in one flat numpy
array of symbols; a round finds each word's best pair, joins its leftmost place in every word
at once and closes the gaps; words without a pair left drop out.  Ids equal those of the
sentencepiece library without begin, end or sampling.

All memory is bounded by bytes, not by words: how much is merged at once, and how many words are
remembered.  Nulls encode like empty text: no ids, and decode to empty text.  Rows that repeat are
encoded like any other, and an empty table gives an empty result."""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how pieces write a space
NONE = np.iinfo(np.int32).max
LONG_WORD = 400  # symbols; longer words go through a heap, as a round for each join would be quadratic
KEPT_BYTES = 32_000_000  # about what a task's remembered words may take before it starts anew
WORD_BYTES = 250  # what a remembered word takes besides its characters and ids
SLICE_BYTES = 500_000  # text worked on at once
ROUND_SYMBOLS = 100_000  # symbols merged at once; their arrays stay small


class PieceTable:
    """The pieces of a BPE model as lookup arrays; small enough to send to every task."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        if sp.normalize(" Ａ  b") != f"{SPACE * 2}Ａ{SPACE * 2}b":
            raise ValueError("only models that keep text as it is and put one space before it are supported")
        self.size = sp.vocab_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in range(self.size)]
        names = [sp.id_to_piece(i) for i in range(self.size)]
        pieces = {name: i for i, name in enumerate(names) if not special[i]}
        if any(SPACE in name.lstrip(SPACE) or "\n" in name and len(name) > 1 for name in pieces):
            raise ValueError("only vocabularies whose pieces end with the word are supported")
        self.first_byte = sp.piece_to_id("<0x00>")
        self.unknown = sp.unk_id()
        self.has_bytes = self.first_byte != self.unknown

        symbols = dict(pieces)  # characters that occur only inside pieces get ids beyond the vocabulary
        for char in sorted({c for name in pieces for c in name}):
            symbols.setdefault(char, len(symbols) + self.size)
        chars = sorted((ord(c), i) for c, i in symbols.items() if len(c) == 1)
        self.chars, self.char_symbols = (np.array(x, np.int64) for x in zip(*chars))

        scores = [sp.get_score(i) for i in range(self.size)]
        rank = {s: r for r, s in enumerate(sorted({scores[i] for i in pieces.values()}, reverse=True))}
        pairs = sorted(
            (symbols[name[:cut]] << 32 | symbols[name[cut:]], i, rank[scores[i]])
            for name, i in pieces.items()
            for cut in range(1, len(name))
            if name[:cut] in symbols and name[cut:] in symbols
        )
        self.pairs, self.joined, self.ranks = (np.array(x, t) for x, t in zip(zip(*pairs), (np.int64, np.int64, np.int32)))
        self.bytes_of = [
            b" \xe2\x81\x87 " if sp.is_unknown(i) else b"" if sp.is_control(i) else bytes([i - self.first_byte]) if sp.is_byte(i)
            else names[i].replace(SPACE, " ").encode()
            for i in range(self.size)
        ]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of symbols the joined piece and its rank, or NONE where no piece joins them."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return self.joined[at], np.where(found, self.ranks[at], NONE)

    def symbols_of(self, text: str) -> np.ndarray:
        """A symbol for each character; characters of no piece become -1 - code point and never join."""
        codes = np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        return np.where(self.chars[at] == codes, self.char_symbols[at], -1 - codes)

    def merge_rounds(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left in each word after all joins, flat, and how many each word has."""
        count = len(words)
        symbols = self.symbols_of("".join(words))
        word = np.repeat(np.arange(count), np.fromiter(map(len, words), np.int64, count))
        joined, rank = self.look_up(symbols[:-1], symbols[1:])
        joined, rank = np.append(joined, 0), np.append(rank, NONE)
        rank[np.flatnonzero(word[1:] != word[:-1])] = NONE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            live = best != NONE
            if not live.all():  # words without a pair leave
                done.append((word[~live], symbols[~live]))
                symbols, word, joined, rank, best = (x[live] for x in (symbols, word, joined, rank, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])]  # the leftmost of each word
            symbols[at] = joined[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))  # each join before it closed one gap
            symbols, word, joined, rank = (x[stay] for x in (symbols, word, joined, rank))
            changed = np.concatenate([at, at - 1])
            changed = changed[changed >= 0]
            last = changed + 1 >= len(word)
            after = np.where(last, changed, changed + 1)
            j, r = self.look_up(symbols[changed], symbols[after])
            joined[changed], rank[changed] = j, np.where(last | (word[after] != word[changed]), NONE, r)
        if not done:
            return np.zeros(0, np.int64), np.zeros(count, np.int64)
        words_left, left = (np.concatenate(x) for x in zip(*done))
        return left[np.argsort(words_left, kind="stable")], np.bincount(words_left, minlength=count)

    def merge_long(self, word: str) -> np.ndarray:
        """The same joins in the same order for one long word, taken from a heap."""
        symbols = self.symbols_of(word)
        joined, rank = self.look_up(symbols[:-1], symbols[1:])
        values, after, before = symbols.tolist(), [*range(1, len(symbols) + 1)], [*range(-1, len(symbols) - 1)]
        pair = {key: (int(j), int(r)) for key, j, r in zip(zip(values, values[1:]), joined, rank)}
        heap = [(r, i, values[i], values[i + 1]) for i, r in enumerate(rank.tolist()) if r != NONE]
        heapq.heapify(heap)
        gone = len(values)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if values[i] != left or j >= gone or values[j] != right:
                continue
            values[i], values[j] = pair[left, right][0], None
            after[i] = after[j]
            if after[i] < gone:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < gone:
                    key = values[a], values[b]
                    if key not in pair:
                        found = self.look_up(np.array(key[:1]), np.array(key[1:]))
                        pair[key] = int(found[0][0]), int(found[1][0])
                    if pair[key][1] != NONE:
                        heapq.heappush(heap, (pair[key][1], a, *key))
        return np.array([v for v in values if v is not None], np.int64)

    def to_ids(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids for symbols: characters outside the vocabulary become their UTF-8 bytes, or unknown."""
        odd = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        if not len(odd):
            return symbols.astype(np.int32), lengths
        code_of = dict(zip(self.char_symbols.tolist(), self.chars.tolist()))
        raw = [chr(-1 - s if s < 0 else code_of[s]).encode() for s in symbols[odd].tolist()]
        if not self.has_bytes:
            symbols[odd] = self.unknown
            return symbols.astype(np.int32), lengths
        repeats = np.ones(len(symbols), np.int64)
        repeats[odd] = [len(b) for b in raw]
        ids = np.repeat(symbols, repeats)
        ids[np.repeat(np.isin(np.arange(len(symbols)), odd), repeats)] = np.frombuffer(b"".join(raw), np.uint8) + self.first_byte
        word = np.repeat(np.arange(len(lengths)), lengths)
        return ids.astype(np.int32), np.bincount(word, weights=repeats, minlength=len(lengths)).astype(np.int64)


class Encoder:
    """Encodes batches of texts and remembers the ids of words it has met."""

    WORDS = re.compile(r" *[^ \n]+| +|\n")

    def __init__(self, table: PieceTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.size = 0
        self.index: dict[str, int] = {}
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def learn(self, words: Iterable[str]) -> None:
        """Remember the ids of new words, a bounded number of symbols at a time.

        Words of about one length are merged together, as they need about as many rounds."""
        words = sorted(words, key=len)
        starts, lengths, ids, at = [self.starts], [self.lengths], [self.ids], len(self.ids)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        cuts = np.flatnonzero(np.diff(ends // ROUND_SYMBOLS, prepend=0, append=-1)).tolist()
        for first, last in zip([0, *cuts], cuts):
            if first == last:
                continue
            found, sizes = self.merged(words[first:last])
            starts.append(at + np.cumsum(sizes) - sizes)
            lengths.append(sizes)
            ids.append(found)
            at += len(found)
        self.index.update(zip(words, range(len(self.lengths), len(self.lengths) + len(words))))
        self.starts, self.lengths, self.ids = map(np.concatenate, (starts, lengths, ids))
        self.size += WORD_BYTES * len(words) + 4 * (int(ends[-1]) if words else 0)

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, flat, and how many each has; words of more than ``LONG_WORD`` symbols one by one."""
        parts, at = [], 0
        for i in [*(i for i, w in enumerate(words) if len(w) > LONG_WORD), len(words)]:
            if i > at:
                parts.append(self.table.to_ids(*self.table.merge_rounds(words[at:i])))
            if i < len(words):
                symbols = self.table.merge_long(words[i])
                parts.append(self.table.to_ids(symbols, np.array([len(symbols)])))
            at = i + 1
        return tuple(map(np.concatenate, zip(*parts)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, flat, and how many each text has."""
        words, counts = [], []
        for text in texts:
            found = self.WORDS.findall(" " + text.replace(SPACE, " ")) if text else []
            words += found
            counts.append(len(found))
        if self.size > KEPT_BYTES:
            self.forget()
        self.learn(set(words).difference(self.index))
        which = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[which] - ends + lengths, lengths) + np.arange(lengths.sum())]
        upto = np.append(0, ends)[np.append(0, np.cumsum(counts)).astype(np.int64)]
        return ids, np.diff(upto)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The array in runs of rows with a bounded amount of text each (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right")))
        yield texts.slice(at, end - at)
        at = end


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)  # one mark for each byte that belongs to no character


def decode_ids(table: PieceTable, ids: list[int]) -> str:
    """The text of ids: byte pieces join to characters, and the space put before the text goes."""
    raw = b"".join(map(table.bytes_of.__getitem__, ids))
    if next((i for i in ids if table.bytes_of[i]), None) != table.unknown:  # its own space stays
        raw = raw.removeprefix(b" ")
    return raw.decode("utf-8", "each-byte")


def read_model(path: str) -> PieceTable:
    """The piece table of a model file that the caller's machine can read."""
    with open(path, "rb") as file:
        return PieceTable(file.read())


def encode(spark: SparkSession, table: PieceTable, text: Column) -> Column:
    """The ids of a text column, array<int>."""
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("array<int>")
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for part in parts:
            for piece in _slices(part):
                ids, lengths = encoder.encode(piece.to_pylist())
                yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(ids, pa.int32()))

    return run.asNondeterministic()(text)  # else the optimizer may encode again wherever the ids are used


def decode(spark: SparkSession, table: PieceTable, ids: Column) -> Column:
    """The text of a column of id arrays; a null array gives empty text."""
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("string")
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array([decode_ids(shared.value, x.as_py() or []) for x in part], pa.string())

    return run(ids)
