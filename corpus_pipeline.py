"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``, and returns such a table; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.llm.decontamination import benchmark_hits, content_key
from partyframe.llm.document_jobs import PACKING_END_ID, SEQUENCE_TOKENS, documents
from partyframe.llm.language import ANY_LANGUAGE, UNKNOWN, fit_languages, predict_languages
from partyframe.llm.packing import cut_pieces, pack
from partyframe.llm.pii import find_personal_data, redact
from partyframe.llm.simhash import near_duplicate_components
from partyframe.llm.storage import broadcast_if_small, materialise
from partyframe.llm.tokens import vocabulary

#: The workers of earlier stages still hold memory when texts are tokenised.
KEPT_WORDS = 75_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, having no letters. Where no document has a label, all with letters stay."""
    model = fit_languages(docs, "text", "lang", "doc_id")
    if not model.languages:
        model = ANY_LANGUAGE
    return predict_languages(docs, model, "text").where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id, and one of rows that repeat it.

    Documents are told apart by id and text, so where two texts have one id, only the duplicate goes.
    """
    keyed = docs.withColumn("content", content_key("doc_id", "text"))
    groups = near_duplicate_components(spark, keyed, "content", "text", shingle=3, max_bits=3).select(F.col("key").alias("content"), "component")
    ids = keyed.groupBy("content").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("rows"))
    first = F.min_by("content", F.struct(F.col("id").isNull(), "id", "content"))
    found = materialise(spark, ids.join(groups.distinct(), "content"), "duplicate-groups")
    kept = found.groupBy("component").agg(first.alias("content"))
    dropped = materialise(spark, found.join(kept, "content", "left_anti").select("content"), "duplicates")
    left = keyed.join(broadcast_if_small(dropped), "content", "left_anti")
    repeated = found.where("rows > 1").join(kept, "content", "left_semi").select("content")
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated)
        left = left.join(repeated, "content", "left_anti").unionByName(keyed.join(repeated, "content", "left_semi").dropDuplicates(["content"]))
    return left.select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share ten successive words with a benchmark item, or all words of a shorter one, or hold an edited item."""
    hits = benchmark_hits(spark, docs, "doc_id", "text", spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id", "text")
    dropped = materialise(spark, hits.where("n_hit > 0 or n_near > 0").select("content").distinct(), "contaminated")
    return docs.withColumn("content", content_key("doc_id", "text")).join(broadcast_if_small(dropped), "content", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    found = docs.withColumn("found", find_personal_data(F.col("text"))).withColumn("text", redact(F.col("text"), F.col("found")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 2048 tokens."""
    pieces = cut_pieces(docs, "doc_id", "text", vocabulary(), PACKING_END_ID, SEQUENCE_TOKENS, keep_words=KEPT_WORDS)
    return pack(spark, pieces.withColumnRenamed("key", "doc_id"), SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, writing what each one keeps."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
