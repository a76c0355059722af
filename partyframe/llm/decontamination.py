"""Benchmark passages in a corpus, by a positional inverted index, with SQL functions alone.

The index holds where each benchmark word stands in each document. A window of
an item can only occur where its two rarest words stand at their distance, so
their lists are shifted by their place in the item and intersected first. Only
what is left is compared with the lists of the item's other words.

Edited passages are found in the same lists: where at most some words of an item
are missing, a few of its rarest words still stand about as far apart as in the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partyframe.llm.storage import broadcast_if_small, materialise

WINDOW = 10
#: The share of an item's words that an edited passage may lack, for items of a window or more.
MISSING = 0.3
#: So many of an item's rarest words, at least, must lie close together before its other words are looked at.
_ANCHORS = 3
_CHUNK = 64
#: A longer passage is looked for in pieces of so many words, which overlap by a window less one word.
PIECE = 100
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands behind the last word of each document; no word has this character.
_END = "\x00"


def split_words(text: Column) -> Column:
    """Lower-case words of letters, digits and all that isn't ASCII; an empty one stands first or last where the text starts or ends otherwise."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BREAKS, -1)


def content_key(key: str, text: str) -> Column:
    """Tells documents apart even where keys repeat or are null."""
    return F.xxhash64(F.col(key), F.col(text))


def _longest_chain(pairs: Column) -> Column:
    """How many of the (place, back) pairs, sorted and with places of the item counted backwards, follow each other in text and item."""

    def add(ends: Column, pair: Column) -> Column:
        at = -pair["back"]
        before = F.filter(ends, lambda e: e < at)
        return F.concat(before, F.array(at), F.slice(ends, F.size(before) + 2, F.size(ends)))

    return F.size(F.aggregate(pairs, F.array().cast("array<int>"), add))


def _near_passages(spark: SparkSession, postings: DataFrame, places: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """The (content, whole, item) where most words of an item stand in order and close together.

    A long item is there if the pieces found have most of its words.

    A word's shift is its place in the document less that in the item. The shifts of
    a match lie in one band of two blocks, each one wider than the number of words that may be missing.
    """
    missing = F.when(F.col("size") >= window, F.floor(F.col("size") * MISSING)).otherwise(0).cast("int")
    sizes = places.groupBy("passage").agg(F.count(F.lit(1)).cast("int").alias("size")).withColumn("missing", missing)
    sized = places.withColumn("term", F.xxhash64("word")).join(counts, "term", "left").join(sizes, "passage")
    ranked = sized.withColumn("rank", F.row_number().over(Window.partitionBy("passage").orderBy(F.coalesce("n", F.lit(0)), "place")))
    rare = ranked.where(F.col("rank") <= F.col("missing") + _ANCHORS).select("passage", "term", F.col("place").alias("at"), "missing", F.least(F.lit(_ANCHORS), F.col("size") - F.col("missing")).alias("needed"))
    rare = materialise(spark, rare, "near-terms")

    block = F.floor((F.col("place") - F.col("at")) / (F.col("missing") + 1)).cast("int")
    banded = postings.join(broadcast_if_small(rare), "term").withColumn("band", F.explode(F.array(block - 1, block)))
    close = banded.groupBy("content", "passage", "band").agg(F.countDistinct("at").alias("met"), F.max("needed").alias("needed"))
    likely = materialise(spark, close.where("met >= needed").select("content", "passage", "band"), "near-likely")

    first = F.col("at") + F.col("band") * (F.col("missing") + 1)
    words = places.join(sizes, "passage").select("passage", "whole", "item", F.xxhash64("word").alias("term"), F.col("place").alias("at"), "size", "missing")
    expected = likely.join(broadcast_if_small(words), "passage").withColumn("first", first).withColumn("last", first + 2 * F.col("missing") + 1)
    expected = expected.withColumn("chunk", F.explode(F.sequence(F.floor(F.col("first") / _CHUNK), F.floor(F.col("last") / _CHUNK))))
    there = postings.join(broadcast_if_small(likely.select("content").distinct()), "content", "left_semi").distinct().withColumn("chunk", F.floor(F.col("place") / _CHUNK))
    met = expected.join(there, ["content", "term", "chunk"]).where(F.col("place").between(F.col("first"), F.col("last")))
    found = met.groupBy("content", "passage", "band").agg(
        F.first("whole").alias("whole"), F.first("item").alias("item"), F.first("size").alias("size"), F.max(F.col("size") - F.col("missing")).alias("needed"), F.countDistinct("at").alias("met"), F.sort_array(F.collect_list(F.struct("place", (-F.col("at")).alias("back")))).alias("pairs")
    )
    enough = F.when(F.col("met") >= F.col("needed"), _longest_chain(F.col("pairs")) >= F.col("needed")).otherwise(False)
    pieces = found.where(enough).select("content", "passage", "whole", "item", "size").distinct()
    totals = sizes.join(places.select("passage", "whole").distinct(), "passage").groupBy("whole").agg(F.count(F.lit(1)).alias("pieces"), F.sum("size").alias("total"))
    whole = pieces.groupBy("content", "whole").agg(F.first("item").alias("item"), F.sum("size").alias("there")).join(broadcast_if_small(totals), "whole")
    return whole.where((F.col("pieces") == 1) | (F.col("there") >= (1 - MISSING) * F.col("total"))).select("content", "whole", "item")


def benchmark_hits(spark: SparkSession, docs: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str, window: int = WINDOW) -> DataFrame:
    """For every document its (content, key, n_words, n_hit, items, n_near, near_items).

    A window is ``window`` successive words of an item, or all words of a shorter
    one. ``n_hit`` counts the document's words that lie in an occurrence of a window,
    and ``items`` lists the items that have one, sorted as strings. ``content`` is the
    document's ``content_key``. Null texts have no words; an item without an id is looked for, but
    not listed.

    ``n_near`` counts the benchmark's passages that the document has whole or edited, and
    ``near_items`` lists their items: at least 70% of an item's words in order, or all of an
    item shorter than a window, with few words between them.
    """
    wholes = benchmark.select(F.monotonically_increasing_id().alias("whole"), F.col(item).cast("string").alias("item"), F.filter(split_words(F.col(item_text)), lambda w: w != "").alias("words"))
    piece = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)), F.lit(PIECE))).alias("first")
    passages = wholes.select("whole", "item", "words", piece).select(F.monotonically_increasing_id().alias("passage"), "whole", "item", F.slice("words", F.col("first"), PIECE + window - 1).alias("words"))
    places = passages.select("passage", "whole", "item", F.posexplode("words").alias("place", "word"))
    places = materialise(spark, places, "benchmark-words")
    terms = materialise(spark, places.select("word", F.xxhash64("word").alias("term")).distinct(), "benchmark-terms")

    words = docs.select(content_key(key, text).alias("content"), F.col(key).alias("key"), split_words(F.col(text)).alias("words"))
    ends = F.when(F.element_at("words", 1) == "", 1).otherwise(0) + F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    listed = words.select("content", "key", (F.size("words") - ends).alias("n_words"), F.posexplode(F.array_append("words", F.lit(_END))).alias("place", "word"))
    wanted = terms.union(spark.createDataFrame([(_END, None)], "word string, term long"))
    index = listed.join(broadcast_if_small(wanted), "word").select("content", F.when(F.col("term").isNull(), F.col("key")).alias("key"), F.when(F.col("term").isNull(), F.col("n_words")).otherwise(F.col("place")).alias("place"), "term")
    index = materialise(spark, index, "postings")
    postings = index.where("term is not null").select("content", "term", "place")

    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    sized = places.withColumn("term", F.xxhash64("word")).join(counts, "term")  # an item word that no document has rules out its windows
    sizes = places.groupBy("passage").agg(F.least(F.count(F.lit(1)), F.lit(window)).cast("int").alias("length"), F.count(F.lit(1)).cast("int").alias("size"))
    starts = sized.join(sizes, "passage").withColumn("start", F.explode(F.sequence(F.greatest(F.col("place") - F.col("length") + 1, F.lit(0)), F.least("place", F.col("size") - F.col("length")))))
    of_window = Window.partitionBy("passage", "start")
    ranked = starts.withColumn("present", F.count(F.lit(1)).over(of_window)).withColumn("rank", F.row_number().over(of_window.orderBy("n", "place")))
    rare = ranked.where("present = length and rank <= 2").select("passage", "term", F.col("place").alias("at"), F.least("length", F.lit(2)).alias("needed")).distinct()
    rare = materialise(spark, rare, "rare-terms")

    shifted = postings.join(broadcast_if_small(rare), "term").groupBy("content", "passage", (F.col("place") - F.col("at")).alias("shift")).agg(F.countDistinct("at").alias("met"), F.max("needed").alias("needed"))
    likely = materialise(spark, shifted.where("met >= needed").select("content", "passage", "shift"), "likely-passages")
    expected = likely.join(places, "passage").select("content", "passage", "shift", "item", F.col("place").alias("at"), (F.col("place") + F.col("shift")).alias("place"), F.xxhash64("word").alias("term"))
    near = postings.join(broadcast_if_small(likely.select("content").distinct()), "content", "left_semi").distinct()
    met = expected.join(near, ["content", "place", "term"]).join(sizes.select("passage", "length"), "passage")
    line = Window.partitionBy("content", "passage", "shift")
    runs = met.withColumn("run", F.col("at") - F.row_number().over(line.orderBy("at")))
    hits = runs.withColumn("long", F.count(F.lit(1)).over(Window.partitionBy("content", "passage", "shift", "run"))).where("long >= length")
    found = hits.groupBy("content").agg(F.countDistinct("place").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    near_found = _near_passages(spark, postings, places, counts, window).groupBy("content").agg(F.count(F.lit(1)).alias("n_near"), F.array_sort(F.collect_set("item")).alias("near_items"))
    all_docs = index.where("term is null").select("content", "key", F.col("place").cast("long").alias("n_words"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    listed_items = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return all_docs.join(found, "content", "left").join(near_found, "content", "left").select("content", "key", "n_words", number("n_hit"), listed_items("items"), number("n_near"), listed_items("near_items"))
