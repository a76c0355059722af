"""Language identification with string kernels.

The kernel of two texts is the number of character n-grams (lengths 1 to 3
blended, each counted once, hashed into buckets) that occur in both, divided by
the geometric mean of their own numbers. A bounded sample of labelled texts
gives Nystroem landmarks and trains one-versus-rest kernel ridge regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partyframe.llm.batches import text_slices

UNKNOWN = "und"
BUCKETS = 1 << 14
LONGEST_GRAM = 3
#: Texts whose n-grams are held at once, for texts of any length.
SLICE_ROWS = 512


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: n-gram buckets x languages. The kernel is linear in the presence vector, so landmarks and regression fold into one matrix."""

    languages: tuple[str, ...]
    weights: np.ndarray


#: Gives every text with a letter the ISO 639 code for a language without a code of its own.
ANY_LANGUAGE = LanguageModel(("mis",), np.zeros((BUCKETS, 1), np.float32))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def presence(texts: list[str | None]) -> np.ndarray:
    """Texts x buckets: 1 where an n-gram of the lower-case letters of a text falls; all 0 without letters."""
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # a run of other characters counts as one blank
    codes, owner = np.where(letter, codes, 32).astype(np.uint32)[kept], owner[kept]
    found = np.zeros(len(texts) * BUCKETS, np.uint8)
    gram = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        if len(codes) < n:
            break
        size = len(codes) - n + 1
        gram = gram[:size] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
        bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
        at = owner[:size].astype(np.int64) * BUCKETS + bucket
        found[at[owner[:size] == owner[n - 1 :]]] = 1
    found = found.reshape(len(texts), BUCKETS)
    has_letters = np.bincount(owner[codes != 32], minlength=len(texts)) > 0
    found[~has_letters] = 0
    return found


def _normalised(found: np.ndarray) -> np.ndarray:
    x = found.astype(np.float32)
    return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))


def fit_languages(docs: DataFrame, text: str, lang: str, key: str, per_language: int = 300, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Fit on the texts of ``docs`` that have a language: at most ``per_language`` of each, drawn by a hash of ``key``.

    The sample is the only bound here; every language of the table is learned.
    Without labelled rows the model knows no language and predicts ``und``.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(key).alias("k"), F.col(lang).alias("l"))
    order = Window.partitionBy("l").orderBy(F.xxhash64("k"), "k")
    drawn = labelled.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("k", "l").distinct()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "t", rows=SLICE_ROWS):
                bits = np.packbits(presence(part["t"].to_pylist()), axis=1)
                yield pa.RecordBatch.from_arrays([part["l"], pa.array([b.tobytes() for b in bits], pa.binary())], names=["l", "bits"])

    texts = docs.select(F.col(key).alias("k"), F.col(lang).alias("l"), F.col(text).alias("t"))
    rows = texts.join(F.broadcast(drawn), ["k", "l"], "left_semi").select("l", "t").mapInArrow(encode, "l string, bits binary").collect()
    rows = sorted((r["l"], bytes(r["bits"])) for r in rows)
    if not rows:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    languages = tuple(sorted({lang for lang, _ in rows}))
    x = _normalised(np.unpackbits(np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(len(rows), -1), axis=1))
    y = np.array([[1.0 if lang == one else -1.0 for one in languages] for lang, _ in rows])
    chosen = x[np.random.default_rng(7).permutation(len(rows))[:landmarks]]
    kernel = (chosen @ chosen.T).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel)
    used = values > 1e-6 * values.max()
    root = vectors[:, used] / np.sqrt(values[used])
    z = (x @ chosen.T) @ root
    balance = (1 / np.maximum((y > 0).sum(axis=0), 1))[np.argmax(y, axis=1)]
    balance *= len(rows) / balance.sum()
    beta = np.linalg.solve(z.T @ (z * balance[:, None]) + ridge * len(rows) * np.eye(z.shape[1]), z.T @ (y * balance[:, None]))
    return LanguageModel(languages, (chosen.T @ (root @ beta)).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole text; ``und`` and 0 for a text that is null or has no letter."""
    fields = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    kept = docs.select([F.col(f"`{f.name}`") for f in fields])
    names = np.array([*model.languages, UNKNOWN], object)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 512 << 10, SLICE_ROWS):
                found = presence(part[text].to_pylist())
                margins = _normalised(found) @ model.weights
                known = found.any(axis=1) & (len(model.languages) > 0)
                best, p = np.full(len(found), len(model.languages)), np.zeros(len(found))
                if known.any():
                    e = np.exp(4 * (margins - margins.max(axis=1, keepdims=True)))
                    best, p = np.where(known, margins.argmax(axis=1), best), np.where(known, 1 / e.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(p, pa.float64())], names=[*part.schema.names, "lang_pred", "score"])

    schema = T.StructType([*fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(score, schema)


def id_remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key as text, modulo ``divisor``: the same fold of a row in every run; a null key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(0))
