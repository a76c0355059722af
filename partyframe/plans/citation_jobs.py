"""Jobs over the citation graph (``paper_nodes``, ``paper_citations``).

Features are split by party as vocabulary ranges: word indices 0-715 belong to
alice, 716-1432 to bob.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.functions.vectors import first_position
from partyframe.operators.udf import map_batches as run_batches
from partyframe.sources.graph import clean_edges, labelled_edges
from partyframe.sources.tables import read_table

PROBE_WORD = 17

GRAPH_TABLES_SQL = """WITH e AS (
  SELECT DISTINCT src, dst FROM paper_citations
  WHERE src <> dst AND src IN (SELECT node_id FROM paper_nodes) AND dst IN (SELECT node_id FROM paper_nodes)),
s AS (SELECT src, dst FROM e UNION SELECT dst AS src, src AS dst FROM e)
SELECT s.src, s.dst, a.label AS src_label, b.label AS dst_label
FROM s JOIN paper_nodes a ON a.node_id = s.src JOIN paper_nodes b ON b.node_id = s.dst"""

ARRAY_SEARCH_SQL = """SELECT node_id, CAST(coalesce(list_position(word_ids, 17), 0) - 1 AS INTEGER) AS position FROM paper_nodes"""


def graph_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symmetric, distinct edges between known papers without self-loops, with both ends' labels."""
    nodes = read_table(spark, base_dir, "paper_nodes")
    edges = clean_edges(nodes, read_table(spark, base_dir, "paper_citations"), label="label")
    return labelled_edges(nodes, edges)


def array_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 0-based position of word 17 in each paper's word list, or -1."""
    nodes = read_table(spark, base_dir, "paper_nodes")
    return nodes.select("node_id", first_position(F.col("word_ids"), PROBE_WORD).alias("position"))


def map_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user function applied to papers in batches: here, the searched word's position in each word list."""
    nodes = read_table(spark, base_dir, "paper_nodes").select("node_id", "word_ids")

    def search_batch(pdf):
        import pandas as pd

        def first(words):
            for i, w in enumerate(words):
                if w == PROBE_WORD:
                    return i
            return -1

        return pd.DataFrame({"node_id": pdf["node_id"], "position": [first(w) for w in pdf["word_ids"]]})

    return run_batches(nodes, search_batch, "node_id bigint, position int")
