"""Cleaned edges of a graph, with and without the labels of their ends."""

# A made-up graph: paper 4 is listed twice, paper 5 has no label, and paper 9 is unknown.
NODES = [(1, 10), (2, 20), (3, 30), (4, 40), (4, 41), (5, None)]
EDGES = [(1, 2), (1, 2), (2, 1), (3, 1), (3, 3), (1, 9), (9, 1), (4, 2), (5, 4), (None, 1), (2, None), (None, None)]


def _tables(spark):
    return spark.createDataFrame(NODES, "node_id long, label int"), spark.createDataFrame(EDGES, "src long, dst long")


def _expected(symmetric, self_loops):
    pairs = set(EDGES) | ({(b, a) for a, b in EDGES} if symmetric else set())
    return sorted(((a, b, x, y) for a, b in pairs if a != b or self_loops for i, x in NODES if i == a for j, y in NODES if j == b), key=str)


def test_the_citation_graph_joins_its_edges_once_per_end(spark, sf_dir):
    from partyframe.plans.citation_jobs import graph_tables

    plan = graph_tables(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2
