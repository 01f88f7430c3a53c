"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. The vector of three letters in a
row is the product of theirs, each rotated by its place; a text's vector is the
sum over all its letter triples. The sum over texts of a language is that
language's profile, and a text gets the language whose profile has the greatest
cosine with its own vector.

A text that is null or has no letter gets ``und`` with score 0. Letters other
than a-z share 37 classes, so any script can be told apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.common import per_text

DIMENSIONS = 512
UNKNOWN = "und"
SLICE = 1 << 20  # characters of a very long text handled at once


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """Class of each code point: 0 for none, 1-26 for a-z, up to 63 for others."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    codes = np.arange(0x110000)
    classes = np.where(letters, 27 + codes * 7 % 37, 0).astype(np.uint8)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return classes


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, ...]:
    """The letters' vectors, rotated for the first, second and third place."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (64, DIMENSIONS))
    return tuple(np.roll(vectors, turn, axis=1) for turn in (2, 1, 0))


def text_vector(text: str | None) -> np.ndarray | None:
    """The sum over a text's letter triples; None without any letter."""
    lowered = (text or "").lower()
    total, seen = np.zeros(DIMENSIONS, np.float64), False
    for start in range(0, len(lowered), SLICE):
        # Three characters of overlap keep the triples across slices.
        codes = np.frombuffer(lowered[max(0, start - 3) : start + SLICE].encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = letter_classes()[codes].astype(np.int32)
        seen |= bool(classes.any())
        classes = np.concatenate(([0], classes[(classes > 0) | (np.roll(classes, 1) > 0)], [0]))
        triples, times = np.unique(classes[:-2] * 4096 + classes[1:-1] * 64 + classes[2:], return_counts=True)
        first, second, third = letter_vectors()
        bound = first[triples >> 12] * second[triples >> 6 & 63] * third[triples & 63]
        total += times.astype(np.float32) @ bound.astype(np.float32)
    return total if seen else None


def has_letter() -> Callable[[Column], Column]:
    """Column function: whether a text has any letter; false for null."""
    found = per_text("found boolean", lambda text: (any(map(str.isalpha, text or "")),))
    return lambda text: found(text)["found"]


def learn_profiles(texts: DataFrame, text: str = "text", language: str = "lang", per_language: int = 2000) -> dict[str, np.ndarray]:
    """Profiles by language from labelled texts.

    Rows without text or language teach nothing. About ``per_language`` rows of
    each language, picked by a hash of the text, are enough and bound the work;
    what reaches the driver are a few vectors per language.
    """
    known = texts.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = {row[0]: row[1] for row in known.groupBy("language").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    picked = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("language")] * 1_000_000)

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for content, name in zip(batch["text"].to_pylist(), batch["language"].to_pylist()):
                vector = text_vector(content)
                if vector is not None:
                    sums[name] = sums.get(name, 0) + vector / np.linalg.norm(vector).clip(1e-9)
        yield pa.RecordBatch.from_pydict({"language": pa.array(list(sums), pa.string()), "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    profiles: dict[str, np.ndarray] = {}
    for row in picked.repartition(12).mapInArrow(bundle, "language string, vector array<double>").collect():
        profiles[row[0]] = profiles.get(row[0], 0) + np.array(row[1])
    # Rounding makes the profiles independent of the order of summation.
    return {k: np.round(v / np.linalg.norm(v).clip(1e-9), 9) for k, v in sorted(profiles.items())}


def identify(profiles: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """Column function: text to struct<lang_pred, score>; the score is the cosine
    with the best profile, 0 to 1. Ties go to the first language by name."""
    names = list(profiles)
    matrix = np.array([profiles[name] for name in names]).reshape(len(names), DIMENSIONS)

    def predict(text):
        vector = text_vector(text)
        if vector is None or not names:
            return UNKNOWN, 0.0
        scores = matrix @ vector / np.linalg.norm(vector).clip(1e-9)
        best = int(scores.argmax())
        return names[best], float(scores[best].clip(0, 1))

    return per_text("lang_pred string, score double", predict)
