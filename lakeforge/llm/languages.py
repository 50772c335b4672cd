"""Language identification in two steps: first the language family, then the language in it.

Texts become character n-gram profiles of the whole text.  Linear support vector machines tell
each family from the others; inside the chosen family one machine for each pair of languages
votes, so that close relatives are told apart by what differs between just those two.

The machines learn from a bounded sample: ``rows_per_language`` labelled texts of each language,
chosen by a hash of their id.  Texts that are null or have no letter are ``und`` with score 0;
without any labelled text every text is ``und``."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Language families by ISO 639-1 code; codes that are not listed form a family of their own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "indic": "bn gu hi mr ne pa si ur",
    "malayic": "id jv ms su",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

SIZE = 4096  # hashed n-grams in a profile
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def profile(text: str) -> np.ndarray:
    """Unit vector of the text's hashed byte pairs and triples, words set apart by one space."""
    words = text.lower().encode().translate(_LETTERS).split()
    raw = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    two = raw[:-1] * np.uint32(0x9E3779B1) + raw[1:] * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + raw[2:] * np.uint32(0x27D4EB2F)
    counts = np.bincount(two >> np.uint32(20), minlength=SIZE) + np.bincount(three >> np.uint32(20), minlength=SIZE)
    roots = np.sqrt(counts, dtype=np.float32)
    return roots / max(float(np.linalg.norm(roots)), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray, weight: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge, accelerated gradient), bias last.

    Both sides count the same in all, however many rows each has."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (weight * ahead - 2 * ((share * y * slack) @ x)) / (4 + weight)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


@dataclass
class LanguageModel:
    """``families`` and, for each, its languages; weights of the machines for both steps."""

    languages: dict[str, list[str]] = field(default_factory=dict)
    family_weights: dict[str, np.ndarray] = field(default_factory=dict)
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure both steps are of it, 0 to 1."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        x = np.append(profile(text), np.float32(1))
        family, sure = next(iter(self.languages)), 1.0
        if self.family_weights:
            margins = {name: float(w @ x) for name, w in self.family_weights.items()}
            family = max(margins, key=margins.get)
            rest = max(m for name, m in margins.items() if name != family)
            sure = _chance(margins[family] - rest)
        names = self.languages[family]
        won, margin = dict.fromkeys(names, 0), dict.fromkeys(names, np.inf)
        for a, b in itertools.combinations(names, 2):
            m = float(self.pair_weights[a, b] @ x)
            won[a if m >= 0 else b] += 1
            margin[a], margin[b] = min(margin[a], m), min(margin[b], -m)
        best = max(names, key=lambda name: (won[name], margin[name]))
        return best, sure * (_chance(2 * margin[best]) if len(names) > 1 else 1.0)


def _chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-min(max(2 * margin, -50), 50))))


def train(profiles: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """A model from profiles and their languages."""
    model = LanguageModel()
    for name in sorted(set(languages)):
        model.languages.setdefault(FAMILY_OF.get(name.lower()[:2], name), []).append(name)
    family = np.array([FAMILY_OF.get(name.lower()[:2], name) for name in languages])
    if len(model.languages) > 1:
        model.family_weights = {name: fit_machine(profiles, family == name) for name in model.languages}
    for names in model.languages.values():
        for a, b in itertools.combinations(names, 2):
            either = (languages == a) | (languages == b)
            model.pair_weights[a, b] = fit_machine(profiles[either], languages[either] == a)
    return model


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 400) -> LanguageModel:
    """Learn from about ``rows_per_language`` rows of each language that ``labelled`` names.

    Rows without a language or a text teach nothing.  Only profiles reach the driver."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, rows_per_language / n))))
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(place < share[F.col("lang")]).select("lang", "text")

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [profile(t).tobytes() if has_letter(t) else None for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["lang"], pa.array(raw, pa.binary())], ["lang", "profile"])

    found = [r for r in sample.mapInArrow(profiles, "lang string, profile binary").collect() if r.profile]
    if not found:
        return LanguageModel()
    found.sort(key=lambda r: (r.lang, bytes(r.profile)))  # the same model whatever the order of arrival
    return train(np.stack([np.frombuffer(r.profile, np.float32) for r in found]), np.array([r.lang for r in found]))


def predict(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """struct<lang, score> for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
        )

    return run(text)
