"""How far the sources of one language differ in their words.

Every pair of sources is compared over every kept term. The work is a cube: a
task owns one block of sources, another block of sources and one block of terms.
It gets the slices of both blocks, adds up the differences there, and the sums of
a pair are reduced along the terms. No task holds more than its cell, however
many sources or terms a language has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partyframe.llm.batches import blank_chunks, lowering_table, text_slices
from partyframe.llm.storage import broadcast_if_small, materialise

#: Sources and terms on one edge of a cell, on average.
GROUP_BLOCK, TERM_BLOCK = 64, 4096
#: Shares count in billionths, and every kept term counts so many times more than it occurs.
UNIT, SMOOTHING = 1_000_000_000, 5

_SLICE = 8 << 20
_TERM_BYTES = lowering_table(b for b in range(128) if not chr(b).isalpha())


def term_counts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, n, docs): how often a term of letters occurs in a group, and in how many of its rows.

    Only A-Z are lower-cased. Nulls count as empty. Each group also has a row for the empty term, so one without terms is listed too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "t", _SLICE):
                words, held = {}, {}
                for group, data in zip(zip(part["lang"].to_pylist(), part["source"].to_pylist()), part["t"].to_pylist()):
                    once = {b""}
                    for chunk in blank_chunks(data.translate(_TERM_BYTES)):
                        terms = chunk.split()
                        words.setdefault(group, Counter()).update(terms)
                        once.update(terms)
                    held.setdefault(group, Counter()).update(once)
                for (lang_of, source_of), rows in held.items():
                    counts = words.get((lang_of, source_of), {})
                    columns = [pa.repeat(lang_of, len(rows)), pa.repeat(source_of, len(rows)), pa.array(list(rows), pa.binary()).cast(pa.string()), pa.array([counts.get(t, 0) for t in rows], pa.int64()), pa.array(list(rows.values()), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(filled(lang).alias("lang"), filled(source).alias("source"), filled(text).cast("binary").alias("t"))
    counted = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (n + SMOOTHING) / (total + SMOOTHING * terms)) in exact arithmetic; null without terms."""
    above = F.lit(UNIT).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(19,0)")
    below = F.when(terms > 0, total + SMOOTHING * terms).cast("decimal(19,0)")
    return F.call_function("div", above, below) + 1


def _compare_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """The summed differences of all pairs of sources in one cell. A source's row without a term has its share of a term that it lacks."""
    heads, slices = rows[rows["term"].isna()].sort_values("source", ignore_index=True), rows[rows["term"].notna()]
    column, terms = pd.factorize(slices["term"])
    shares = np.repeat(heads["share"].to_numpy(np.int64)[:, None], len(terms) + 1, axis=1)
    shares[heads["source"].searchsorted(slices["source"]), column] = slices["share"]
    absent = int(heads["terms"].iloc[0]) - len(terms)  # terms of the cell that none of these sources has
    one, other, side, names = rows["one"].iloc[0], rows["other"].iloc[0], heads["side"].to_numpy(), heads["source"].to_numpy()
    out = [pd.DataFrame({"source": [], "item": [], "value": []}, dtype=object)]
    for i in np.flatnonzero(side == one):
        against = np.arange(i + 1, len(heads)) if one == other else np.flatnonzero(side == other)
        gaps = np.abs(shares[against] - shares[i])
        out.append(pd.DataFrame({"source": names[i], "item": names[against], "value": gaps[:, :-1].sum(axis=1) + absent * gaps[:, -1]}))
    return pd.concat(out).assign(lang=rows["lang"].iloc[0])[["lang", "source", "item", "value"]]


def source_divergence(spark: SparkSession, docs: DataFrame, text: str, lang: str, source: str, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the others, and by which terms.

    A language keeps the terms that at least ``least_docs`` of its rows hold. A
    term's share of a source is smoothed and counts in billionths. Part ``pair``
    has every other source of the language with the sum of the differences over
    all kept terms, which is 0 if there are none. Part ``term`` has the
    ``top_terms`` terms that a source holds more often than its language does.
    Ranks run from the largest value, then by item in byte order. All sums are exact.
    An empty table gives an empty result, and a language's only source no pair.
    """
    counts = materialise(spark, term_counts(docs, text, lang, source), "term-counts")
    kept = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")).where(F.col("docs") >= least_docs)
    kept = materialise(spark, kept.select("lang", "term", F.col("n").alias("lang_n")), "kept-terms")
    used = counts.join(broadcast_if_small(kept), ["lang", "term"]).select("lang", "source", "term", "n", "lang_n")

    totals = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = counts.where("term = ''").select("lang", "source").join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(totals, "lang", "left")
    groups = materialise(spark, groups.fillna(0, ["total", "terms", "lang_total"]), "source-groups")
    sizes = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / GROUP_BLOCK).alias("group_blocks"), F.greatest(F.ceil(F.max("terms") / TERM_BLOCK), F.lit(1)).alias("term_blocks"))
    groups = groups.join(sizes, "lang").withColumn("side", F.pmod(F.xxhash64("source"), "group_blocks"))
    shared = used.join(broadcast_if_small(groups), ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    shared = materialise(spark, shared.withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks")), "term-shares")

    in_block = kept.join(sizes, "lang").groupBy("lang", F.pmod(F.xxhash64("term"), "term_blocks").alias("term_block")).agg(F.count(F.lit(1)).alias("block_terms"))
    heads = groups.withColumn("term_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1))).join(in_block, ["lang", "term_block"], "left")
    lacking = F.coalesce(_share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0))
    columns = ("lang", "source", "side", "group_blocks", "term_block")
    heads = heads.select(*columns, F.lit(None).cast("string").alias("term"), lacking.alias("share"), F.coalesce("block_terms", F.lit(0)).alias("terms"))
    slices = heads.union(shared.select(*columns, "term", "share", F.lit(0)))
    met = slices.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("group_blocks") - 1)))
    cells = met.select("lang", F.least("side", "met").alias("one"), F.greatest("side", "met").alias("other"), "term_block", "source", "side", "term", "share", "terms")
    partial = cells.groupBy("lang", "one", "other", "term_block").applyInPandas(_compare_cell, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = pairs.select("lang", F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("p"), "value").select("lang", "p.*", "value")

    above = F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    typical = shared.select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, rows: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", both).union(ranked("term", typical).where(F.col("rank") <= top_terms))
