"""Jobs over a folder's ``documents`` table, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.llm.chunking import fingerprint_with_edits
from partyframe.llm.collocations import collocations
from partyframe.llm.decontamination import benchmark_hits
from partyframe.llm.divergence import source_divergence
from partyframe.llm.language import fit_languages, id_remainder, predict_languages
from partyframe.llm.licenses import scan_licenses
from partyframe.llm.packing import cut_pieces, pack
from partyframe.llm.pii import find_personal_data
from partyframe.llm.quality import fit_quality, score_quality
from partyframe.llm.simhash import near_duplicate_components
from partyframe.llm.token_files import read_token_files, write_token_files
from partyframe.llm.tokens import vocabulary
from partyframe.session import scratch_path

SEQUENCE_TOKENS = 2048
PACKING_END_ID = 0
DOCUMENT_END_ID = 2
GOOD_SCORE = 0.7


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the other four folds of five (``held_out`` marks the fifth)."""
    held_out = id_remainder("doc_id", 5) == 0
    docs = documents(spark, folder)
    model = fit_languages(docs.where(~held_out), "text", "lang", "doc_id")
    return predict_languages(docs.select("doc_id", "text"), model, "text").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near duplicates: 3-word shingles, 3 bits."""
    found = near_duplicate_components(spark, documents(spark, folder), "doc_id", "text", shingle=3, max_bits=3)
    return found.select(F.col("key").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 2048."""
    pieces = cut_pieces(documents(spark, folder), "doc_id", "text", vocabulary(), PACKING_END_ID, SEQUENCE_TOKENS)
    return pack(spark, pieces.withColumnRenamed("key", "doc_id"), SEQUENCE_TOKENS)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and report each document as read back from them."""
    files = write_token_files(spark, documents(spark, folder), "doc_id", "text", vocabulary(), DOCUMENT_END_ID, scratch_path(spark, "token-ids"))
    return read_token_files(spark, files).withColumnRenamed("key", "doc_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk fingerprint of every document, beside those of a half-edited copy and of the next document."""
    return fingerprint_with_edits(spark, documents(spark, folder), "doc_id", "text").withColumnRenamed("key", "doc_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data in every document, with counts and a digest for the four commonest kinds."""
    common = ("email", "ip", "card", "phone")
    found = documents(spark, folder).select("doc_id", find_personal_data(F.col("text")).alias("found"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.array_join(F.transform(F.filter("found", lambda s: s["kind"].isin(*common)), place), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, common), F.sha2(base, 256).alias("base_sha256"), F.array_join(F.transform("found", place), ",").alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is in the benchmark, by windows of ten words, which items it holds, and which it holds whole or edited."""
    hits = benchmark_hits(spark, documents(spark, folder), "doc_id", "text", spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id", "text")
    return hits.select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near", F.array_join("near_items", ",").alias("near_items")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labels of three folds of four (``held_out`` marks the fourth)."""
    held_out = id_remainder("doc_id", 4) == 2
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(docs, labels.where(~held_out), "doc_id", "text", "n_chars", "quality")
    scored = score_quality(docs.select("doc_id", "text", "n_chars"), model, "text", "n_chars")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, pair by pair, and the words most typical of each."""
    return source_divergence(spark, documents(spark, folder), "text", "lang", "source")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words of each language that stand together most, from ten occurrences on."""
    return collocations(spark, documents(spark, folder), "text", "lang")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or carries, with the places of three short notices.

    ``score`` rises with the rarity of the best passage's words and is 0 without any.
    """
    found = scan_licenses(documents(spark, folder).select("doc_id", "text"), "text")
    notices = F.filter("licenses", lambda l: l["notice"])
    starts = F.transform(notices, lambda l: l["start"].cast("long"))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda l: l["label"]))), ",")
    best = F.coalesce(F.array_max(F.transform("licenses", lambda l: l["evidence"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size(notices).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), labels(notices).alias("base_labels"), labels(F.col("licenses")).alias("labels"), (best / (best + 10)).alias("score")
    )
