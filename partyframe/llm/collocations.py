"""Phrases whose words stand together far more often than chance has it.

Frequent phrases are found by partitioning. The corpus is dealt into a few
shards, and each is mined completely at a support lowered in proportion: a phrase
that stays below it in every shard can't be frequent. What is frequent in some shard
is a candidate, and all candidates are then counted exactly over the whole corpus.

Mining needs only a phrase's hash. Phrases that share one can add a candidate, but
never lose one, and the exact count drops it again. The candidates are kept in a bit
map of bounded size, so that the count can pass over all other phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partyframe.llm.batches import blank_chunks, lowering_table, mix, text_slices
from partyframe.llm.storage import broadcast_if_small, materialise

SHARDS = 3
LONGEST = 3
UNKNOWN = "und"
#: Parts of a language that are ranked on their own before their best phrases meet.
SALTS = 200
#: Sizes of the candidates' bit map, as powers of two. A full one lets more phrases into the exact count, and never fewer.
LEAST_BITS, MOST_BITS = 20, 29

_SLICE = 4 << 20
_PHRASE_BYTES = lowering_table(b"\t", breaks=b".,;:!?\n\v\f\r")


def _language_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The joined texts of each language in a slice, with a full stop as a word of its own between any two pieces."""
    for batch in batches:
        for part in text_slices(batch, "t", _SLICE):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(part["lang"].to_pylist(), part["t"].to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, held in texts.items():
                yield lang, b".".join(held).translate(_PHRASE_BYTES).replace(b".", b" . ")


def _phrases(lang: str, text: bytes) -> Iterator[tuple[list[bytes], list[np.ndarray], np.ndarray, np.ndarray]]:
    """(words, phrases, n, hashes) of the distinct phrases of one size in one part of a text.

    ``phrases`` has the places in ``words`` of their first words, their second words and so on, and
    ``n`` says how often each occurs. A part begins with the last words of the one before, so no phrase is cut or counted twice.
    """
    kept = b""
    for chunk in blank_chunks(text, _SLICE):
        chunk = b" ".join([kept, chunk]).strip()
        if not chunk:
            continue
        row = pc.ascii_split_whitespace(pa.array([chunk], pa.binary()).cast(pa.large_string())).flatten().dictionary_encode()
        words, codes, before = row.dictionary.cast(pa.large_binary()).to_pylist(), row.indices.to_numpy().astype(np.int64), len(kept.split())
        hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        stops = np.concatenate([[0], np.cumsum(codes == (words.index(b".") if b"." in words else -1))])
        for size in range(1, LONGEST + 1):
            first, last = max(0, before - size + 1), max(0, len(codes) - size + 1)
            packed = np.zeros(max(0, last - first), np.int64)
            for i in range(size):  # a part has fewer than 2**21 words, so three numbers fit
                packed = packed << 21 | codes[first + i : last + i]
            packed, n = np.unique(packed[stops[first + size : last + size] == stops[first:last]], return_counts=True)
            phrases = [packed >> 21 * i & (1 << 21) - 1 for i in reversed(range(size))]
            hashes = np.full(len(packed), xxhash.xxh64_intdigest(lang), np.uint64)
            for word in phrases:
                hashes = mix(hashes * np.uint64(31) + hashed[word])
            yield words, phrases, n, hashes >> np.uint64(2)
        kept = b" ".join([words[i] for i in codes[1 - LONGEST :].tolist()])


def _mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of each phrase's hash in the shard that the task belongs to."""
    shard = np.uint64(TaskContext.get().partitionId() % SHARDS << 62)
    for lang, text in _language_texts(batches):
        for _, _, n, hashes in _phrases(lang, text):
            yield pa.RecordBatch.from_arrays([pa.array((hashes | shard).view(np.int64)), pa.array(n, pa.int64())], names=["hash", "n"])


def _candidate_map(spark: SparkSession, texts: DataFrame, support: int) -> np.ndarray:
    """A bit map with the hashes of all phrases that are frequent in some shard."""
    # counts are summed after the exchange alone: each slice has summed its own already
    in_shards = texts.mapInArrow(_mine, "hash long, n long").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"))
    frequent = in_shards.where(F.col("n") > (support - 1) // SHARDS)  # at or below this in every shard, a phrase can't reach the support
    frequent = materialise(spark, frequent.select("hash"), "frequent-phrases")
    size = min(max((16 * frequent.count()).bit_length(), LEAST_BITS), MOST_BITS)
    place = F.col("hash").bitwiseAND((1 << size) - 1)
    words = frequent.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))).alias("bits"))
    found, bits = words.toArrow(), np.zeros(1 << size - 6, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def phrase_counts(spark: SparkSession, docs: DataFrame, text: str, lang: str, support: int) -> DataFrame:
    """(lang, phrase, size, n) of every phrase of 1 to 3 words that a language has ``support`` times or more.

    Each language also has a row of size 0 with the number of all its words. Only A-Z are
    lower-cased. Phrases don't cross ``.,;:!?`` or line ends. Null languages count as ``und`` and null texts as empty.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("t"))
    candidates = spark.sparkContext.broadcast(_candidate_map(spark, texts, support))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = candidates.value
        for lang, text in _language_texts(batches):
            for words, phrases, n, hashes in _phrases(lang, text):
                place = hashes & np.uint64(64 * len(bits) - 1)
                chosen = (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                size, counts = len(phrases), n[chosen]
                phrases = [b" ".join([words[i] for i in p]) for p in zip(*(w[chosen].tolist() for w in phrases))]
                sizes = np.full(len(phrases), size)
                if size == 1:
                    phrases, sizes, counts = [*phrases, b""], np.append(sizes, 0), np.append(counts, n.sum())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], names=["lang", "phrase", "size", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(f"n >= {support} or size = 0")


def collocations(spark: SparkSession, docs: DataFrame, text: str, lang: str, support: int = 10, within: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of 2 or 3 words of each language that stand together most.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times.
    Its score is floor(1000000 a a / (l r)) at its weakest cut, the first of equal ones. A phrase is
    left out if a longer one around it occurs at least ``within`` percent as often. Ties in score go to the more
    frequent phrase, then to the first in byte order. ``n`` counts the language's words.
    An empty table gives an empty result.
    """
    counts = materialise(spark, phrase_counts(spark, docs, text, lang, support), "phrase-counts")
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    part_counts = broadcast_if_small(counts.where("size between 1 and 2").select("lang", "phrase", "n"))
    side = lambda name, n: part_counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))

    cut = counts.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.select("lang", "phrase", "size", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a"), exact("l") * exact("r"))
    scored = cut.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    inner = F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase")
    around = counts.where("size = 3").select("lang", inner, "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = weakest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < within * F.col("a"), F.lit(True)))
    best = lambda rows, *group: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    ranked = best(best(free, F.pmod(F.xxhash64("phrase"), F.lit(SALTS))))  # a language's phrases are not all ranked in one task
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
