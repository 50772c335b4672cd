"""Secrets in texts: patterns propose candidates, a small character network judges each of them.

Three exact patterns always count: assigned passwords and tokens, cloud access keys and long hex
strings.  Every other long token with letters and digits, or what these leave of one, is a
candidate too; a convolutional
network written in numpy reads its characters and those around it and decides.  The network
learns from labelled findings when a scan starts, and its threshold is the highest that still
finds ``recall`` of the labelled secrets held out from training.

Null texts count as empty.  Spans are in code points, end exclusive."""

from __future__ import annotations

import random
import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "token")  # in this order where two spans start together
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

LONGEST_WORD = 20  # tokens at least this long are candidates; both exact token patterns need as much
_TOKEN = bytes(120 if chr(c) in string.ascii_letters + string.digits + "+/_=-" else 32 for c in range(256))
_RUN = b"x" * LONGEST_WORD
JOINING = "+/_=-"  # token characters that may join two secrets

BEFORE, INSIDE, AFTER = 20, 44, 8  # characters of one view; long candidates get several views
WIDTH = BEFORE + INSIDE + AFTER


def token_runs(text: str) -> list[tuple[int, int]]:
    """Where runs of token characters of ``LONGEST_WORD`` or more stand."""
    raw = text.encode()
    runs, mask, found, chars, at = [], raw.translate(_TOKEN), 0, 0, 0
    while (found := mask.find(_RUN, found)) >= 0:
        end = mask.find(b" ", found)
        end = len(mask) if end < 0 else end
        chars += len(raw[at:found].decode())
        runs.append((chars, chars + end - found))  # token characters take one byte each
        chars, at, found = chars + end - found, end, end
    return runs


def exact_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """Spans of the three exact patterns."""
    spans = []
    low = text.encode().lower()
    if any(word in low for word in KEYWORDS):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for start, end in runs:  # both patterns match only inside such runs
        spans += [("access", *m.span()) for m in ACCESS.finditer(text, start, end) if m.end() - m.start() >= 20]
        spans += [("hex", *m.span()) for m in HEX.finditer(text, start, end) if m.end() - m.start() >= 24]
    return spans


def views(text: str, start: int, end: int) -> list[np.ndarray]:
    """Character codes of the candidate and what surrounds it, in as many pieces as it needs."""
    out = []
    for at in range(start, end, INSIDE):
        first = at - BEFORE
        piece = text[max(0, first) : min(at + INSIDE, end) + AFTER]
        codes = np.zeros(WIDTH, np.uint8)
        own = np.minimum(np.frombuffer(piece.encode("utf-32-le"), np.uint32), 127)[: WIDTH - max(0, -first)]
        codes[max(0, -first) : max(0, -first) + len(own)] = own
        out.append(codes)
    return out


@dataclass
class SecretNetwork:
    """Characters to vectors, one convolution, the strongest response of each filter, one output."""

    embed: np.ndarray  # 128 x d
    filters: np.ndarray  # k*d x f
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    threshold: float = 0.5
    span: int = 5

    @classmethod
    def fresh(cls, rng: np.random.Generator, d: int = 8, f: int = 24, span: int = 5) -> SecretNetwork:
        draw = lambda *shape: (rng.standard_normal(shape) * (2 / shape[0]) ** 0.5).astype(np.float32)
        return cls(rng.standard_normal((128, d)).astype(np.float32) * 0.5, draw(span * d, f), np.zeros(f, np.float32), draw(f, 1)[:, 0], span=span)

    def _respond(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self.embed[x]
        windows = np.concatenate([vectors[:, i : WIDTH - self.span + 1 + i] for i in range(self.span)], axis=2)
        responses = windows @ self.filters + self.bias
        best = responses.argmax(axis=1)
        return windows, best, np.maximum(0, np.take_along_axis(responses, best[:, None], 1)[:, 0])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of a secret for each row of character codes."""
        parts = [self._respond(x[i : i + 512])[2] @ self.output + self.offset for i in range(0, len(x), 512)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0, np.float32), *parts]), -30, 30)))

    def step(self, x: np.ndarray, y: np.ndarray, state: dict, rate: float) -> None:
        """One Adam step on the cross entropy of a batch."""
        windows, best, h = self._respond(x)
        error = (1 / (1 + np.exp(-np.clip(h @ self.output + self.offset, -30, 30))) - y) / len(y)
        back = error[:, None] * self.output * (h > 0)
        rows = np.arange(len(x))[:, None]
        picked = windows[rows, best]  # batch x f x k*d
        to_vectors = (back[:, :, None] * self.filters.T).reshape(len(x), -1, self.span, self.embed.shape[1])
        embed = np.zeros_like(self.embed)
        np.add.at(embed, x[rows[:, :, None], best[:, :, None] + np.arange(self.span)], to_vectors)
        slopes = {"embed": embed, "filters": np.einsum("nf,nfk->kf", back, picked), "bias": back.sum(0), "output": h.T @ error, "offset": error.sum()}
        state["t"] = t = state.get("t", 0) + 1
        for name, slope in slopes.items():
            mean, square = state.get(name, (0.0, 0.0))
            state[name] = mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            setattr(self, name, getattr(self, name) - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-7))


def labelled_findings(count: int, seed: int = 7) -> list[tuple[str, int, int, bool]]:
    """(text, start, end, secret or not): made-up findings such as a reviewer would label.

    No string here is a real credential; all are drawn from a seeded generator."""
    rng = random.Random(seed)
    draw = lambda chars, low, high: "".join(rng.choices(chars, k=rng.randint(low, high)))
    word = lambda: "".join(rng.choices(["an", "re", "ti", "on", "the", "ver", "en", "lo", "mi", "sta", "qu", "er", "ic", "al", "no"], k=rng.randint(1, 5)))
    base64, upper = string.ascii_letters + string.digits + "+/", string.ascii_uppercase + string.digits
    secrets = [
        lambda: draw(base64, 32, 64), lambda: draw(base64, 40, 40) + "==", lambda: "AKIA" + draw(upper, 16, 16), lambda: draw("0123456789abcdef", 32, 64),
        lambda: rng.choice(["ghp_", "sk-", "xoxb-", "glpat-", "AIza"]) + draw(string.ascii_letters + string.digits, 30, 40),
        lambda: "eyJ" + draw(string.ascii_letters + string.digits + "_-", 40, 120),
    ]
    harmless = [
        lambda: "-".join(word() for _ in range(5)) + str(rng.randint(1, 99)), lambda: "_".join([word(), word(), word(), word(), str(rng.randint(1, 2030))]),
        lambda: "/".join([word(), word(), word(), word(), word() + str(rng.randint(0, 99))]), lambda: draw(string.digits, 20, 30),
        lambda: word() + word() + word() + word() + word() + str(rng.randint(0, 9)), lambda: "=" * rng.randint(20, 40) + str(rng.randint(1, 9)),
        lambda: f"20{rng.randint(10, 29)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}-{word()}-{word()}-{word()}", lambda: (word() + word() + word() + word()).upper() + "-" + draw(string.digits, 1, 4),
        lambda: "-".join(draw(string.digits, 3, 5) for _ in range(5)), lambda: draw("ab1", 1, 2) * rng.randint(12, 30),
    ]
    lead = ["key: ", "value=", "see ", "", "use ", "secret ", "id ", "at ", "https://", "Authorization: Bearer ", "file "]
    rows = []
    for _ in range(count):
        secret = rng.random() < 0.5
        token = rng.choice(secrets if secret else harmless)()
        before = " ".join(word() for _ in range(rng.randint(0, 5))) + " " + rng.choice(lead) + rng.choice(["", "", "'", '"'])
        rows.append((before + token + rng.choice(["", " ", ". ", '" ', "\n"]) + word(), len(before), len(before) + len(token), secret))
    return rows


def train(findings: list[tuple[str, int, int, bool]], recall: float = 0.98, passes: int = 12, seed: int = 7) -> SecretNetwork:
    """A network whose threshold finds ``recall`` of the secrets among the findings kept out of training (every fifth)."""
    shown = [(v, k, secret) for k, (text, start, end, secret) in enumerate(findings) for v in views(text, start, end)]
    x, row, y = np.stack([s[0] for s in shown]), np.array([s[1] for s in shown]), np.array([s[2] for s in shown], np.float32)
    rng = np.random.default_rng(seed)
    network, state, kept = SecretNetwork.fresh(rng), {}, np.flatnonzero(row % 5 > 0)
    for turn in range(passes):
        order = rng.permutation(kept)
        for i in range(0, len(order), 128):
            network.step(x[order[i : i + 128]], y[order[i : i + 128]], state, 0.01 * 0.8**turn)
    held = np.array([f[3] for f in findings])[::5]
    scores = np.zeros(len(findings))
    np.maximum.at(scores, row, network.score(x))
    secrets = np.sort(scores[::5][held])
    network.threshold = float(secrets[int((1 - recall) * len(secrets))]) if len(secrets) else 0.5
    return network


def uncovered(text: str, runs: list[tuple[int, int]], covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What the sorted spans leave of the runs, without the character that joins it to a span; long pieces only."""
    pieces, k = [], 0
    for start, end in runs:
        while k < len(covered) and covered[k][1] <= start:
            k += 1
        at, later = start, k
        while later < len(covered) and covered[later][0] < end:
            first, last = covered[later]
            pieces.append((at, first - (first > at and text[first - 1] in JOINING)))
            at = max(at, last + (last < end and text[last] in JOINING))
            later += 1
        pieces.append((at, end))
    return [(a, b) for a, b in pieces if b - a >= LONGEST_WORD]


def find(text: str | None, network: SecretNetwork) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every secret, by start and then kind."""
    if not text:
        return []
    runs = token_runs(text)
    spans = exact_spans(text, runs)
    covered = sorted(s[1:] for s in spans)
    others = [("token", a, b) for a, b in uncovered(text, runs, covered) if re.search("[0-9]", text[a:b]) and re.search("[A-Za-z]", text[a:b])]
    if not (all_spans := spans + others):
        return []
    shown = [views(text, a, b) for _, a, b in all_spans]
    scores = np.zeros(len(all_spans))
    np.maximum.at(scores, np.repeat(np.arange(len(shown)), [len(v) for v in shown]), network.score(np.stack([v for vs in shown for v in vs])))
    found = [(*span, float(s)) for span, s in zip(all_spans, scores) if span[0] != "token" or s >= network.threshold]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def scan(spark: SparkSession, network: SecretNetwork, text: Column) -> Column:
    """The secrets of a text column, by start."""
    shared = spark.sparkContext.broadcast(network)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf(SPANS)
    def run(texts: pa.Array) -> pa.Array:
        rows = (find(t.as_py(), shared.value) for t in texts)
        return pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in row] for row in rows], kind)

    return run.asNondeterministic()(text)  # else the optimizer may scan again wherever the spans are used


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each found secret replaced by ``mark``; other texts stay as they are."""

    @F.arrow_udf("string")
    def run(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, found):
            text, parts, at = text.as_py(), [], 0
            for span in (spans.as_py() or []) if text else []:
                if span["end"] > at:
                    parts += [text[at : span["start"]], mark] if span["start"] >= at else []
                    at = span["end"]
            out.append("".join([*parts, text[at:]]) if at else text)
        return pa.array(out, pa.string())

    return F.when(F.size(spans) > 0, run(text, spans)).otherwise(text)
