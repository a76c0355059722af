"""Small rows made up for the tests: empty text in CSV files, tied cut points, and labels of one class."""

import pytest

from partyframe.operators.features import approx_split_points, woe_table
from partyframe.session import scratch_path
from partyframe.sources.csv_io import export_and_reload


def test_csv_keeps_empty_text_apart_from_null(spark):
    rows = [(1, ""), (2, None), (3, 'a "b"; c'), (4, " d ")]
    assert sorted(map(tuple, export_and_reload(spark, spark.createDataFrame(rows, "i int, t string"), scratch_path(spark, "csv")).collect())) == rows


def test_tied_quartiles_keep_all_three_cut_points(spark):
    df = spark.createDataFrame([(float(v),) for v in [1] * 90 + [5] * 10], "x double")
    assert approx_split_points(df, ["x"], 0.25) == {"x": [1.0, 1.0, 1.0]}


def test_labels_of_one_class_have_no_evidence(spark):
    rows = woe_table(spark.createDataFrame([("a", 1), ("b", 1)], "x string, y int"), ["x"], "y").collect()
    assert [r["woe"] for r in rows] == [None, None]
