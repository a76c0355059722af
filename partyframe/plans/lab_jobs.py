"""Jobs over the lab panel (``lab_panels``: sample_id, f01..f30, label) as parties would hold it.

Exact copies share a sample_id, so "distinct rows" are one row per sample_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.functions.vectors import dot, leaky_relu, relu, sigmoid, softmax
from partyframe.operators import features as fe
from partyframe.operators.align import concat_columns as concat_blocks
from partyframe.operators.ordering import assign_by_ranges, global_positions
from partyframe.sources.party_readers import read_mixed, write_party_blocks
from partyframe.sources.tables import LAB_FEATURES, read_table
from partyframe.session import scratch_path

FIRST_HALF = LAB_FEATURES[:15]
SECOND_HALF = LAB_FEATURES[15:]


def distinct_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lab_panels").dropDuplicates(["sample_id"])


def complete_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_panels(spark, base_dir).dropna(subset=LAB_FEATURES)


def features_array(columns=LAB_FEATURES):
    return F.array(*[F.col(c).cast("double") for c in columns])


def concat_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two parties' feature blocks (f01-f15 and f16-f30 with the label) joined into one vector per sample."""
    panels = distinct_panels(spark, base_dir)
    blocks = {"one": panels.select("sample_id", *FIRST_HALF), "two": panels.select("sample_id", *SECOND_HALF, "label")}
    return concat_blocks(blocks, "sample_id", LAB_FEATURES).select("sample_id", "features", "label")


def row_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 1-based row numbers of the distinct samples in sample_id order."""
    ids = distinct_panels(spark, base_dir).select("sample_id")
    return global_positions(ids, ["sample_id"]).select("sample_id", (F.col("position") + 1).alias("row_no"))


def split_rows_by_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-open position ranges to parties: alice [0, 200), bob [200, 400), carol from 400."""
    ids = distinct_panels(spark, base_dir).select("sample_id")
    positioned = global_positions(ids, ["sample_id"])
    ranges = [("alice", 0, 200), ("bob", 200, 400), ("carol", 400, None)]
    return positioned.select("sample_id", assign_by_ranges("position", ranges).alias("party"))


def split_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column split into two party tables, each written to its own folder, returned in long form."""
    panels = distinct_panels(spark, base_dir)
    one = panels.select("sample_id", F.lit("one").alias("party"), features_array(FIRST_HALF).alias("features"), F.lit(None).cast("int").alias("label"))
    two = panels.select("sample_id", F.lit("two").alias("party"), features_array(SECOND_HALF).alias("features"), "label")
    root = scratch_path(spark, "lab_column_split")
    paths = write_party_blocks({"one": one, "two": two}, root)
    return spark.read.parquet(paths["one"]).unionByName(spark.read.parquet(paths["two"]))


GRID_ROW_BLOCKS = [(0, 0, 200), (1, 200, 400), (2, 400, None)]
GRID_PARTIES = [("one", LAB_FEATURES[0:10], True), ("two", LAB_FEATURES[10:20], False), ("three", LAB_FEATURES[20:30], False)]


def split_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three row blocks (by position: <200, 200-399, 400 on) by three column blocks, one cell per party and block."""
    positioned = global_positions(distinct_panels(spark, base_dir), ["sample_id"], out="row_no")
    block = F.when(F.col("row_no") < 200, 0).when(F.col("row_no") < 400, 1).otherwise(2)
    cells = [
        positioned.select(
            "sample_id",
            F.lit(name).alias("party"),
            block.alias("block"),
            features_array(cols).alias("features"),
            (F.col("label") if has_label else F.lit(None).cast("int")).alias("label"),
        )
        for name, cols, has_label in GRID_PARTIES
    ]
    out = cells[0]
    for c in cells[1:]:
        out = out.unionByName(c)
    return out.select("sample_id", "party", F.col("block").cast("int"), "features", "label")


def near_equal_blocks(positioned: DataFrame, n: int, blocks: int = 3, position: str = "position"):
    """Block index of a position when n rows are cut into near-equal blocks, the first ones one row larger."""
    size, extra = divmod(n, blocks)
    expr = None
    start = 0
    for b in range(blocks - 1):
        start += size + (1 if b < extra else 0)
        cond = F.col(position) < F.lit(start)
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    last = F.lit(blocks - 1)
    return (last if expr is None else expr.otherwise(last)).cast("int")


MIXED_PARTIES = {"one": [*LAB_FEATURES[0:10], "label"], "two": LAB_FEATURES[10:20], "three": LAB_FEATURES[20:30]}


def mixed_blocks(spark: SparkSession, base_dir: str, panels: DataFrame | None = None) -> dict[int, dict[str, DataFrame]]:
    """The lab panel as three row blocks (near-equal, in sample_id order), each split by columns across three parties."""
    panels = panels if panels is not None else distinct_panels(spark, base_dir)
    n = panels.count()
    positioned = global_positions(panels, ["sample_id"])
    tagged = positioned.withColumn("block", near_equal_blocks(positioned, n))
    return {
        b: {party: tagged.filter(F.col("block") == b).select("sample_id", *cols) for party, cols in MIXED_PARTIES.items()}
        for b in range(3)
    }


def read_mixed_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assemble the three-by-three block layout back into one keyed table with its block number."""
    table = read_mixed(mixed_blocks(spark, base_dir), "sample_id")
    return table.select("sample_id", "block", *LAB_FEATURES, "label")


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature rescaled to [0, 1] by its minimum and maximum; constant features give 0."""
    panels = distinct_panels(spark, base_dir)
    scaler = fe.fit_minmax(panels, LAB_FEATURES)
    return panels.select("sample_id", F.array(*[scaler.column(c) for c in LAB_FEATURES]).alias("scaled"))


def row_max_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row divided by its largest absolute feature value."""
    panels = distinct_panels(spark, base_dir)
    return panels.select("sample_id", fe.row_max_normalize(features_array()).alias("normalized"))


def cross_party_extrema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum and maximum of every feature over all parties' rows."""
    panels = read_table(spark, base_dir, "lab_panels")
    row = panels.agg(*[F.min(c).alias(f"lo_{c}") for c in LAB_FEATURES], *[F.max(c).alias(f"hi_{c}") for c in LAB_FEATURES])
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"lo_{c}").alias("min_value"), F.col(f"hi_{c}").alias("max_value")) for c in LAB_FEATURES])
    return row.select(F.inline(pairs))


VECTOR_WEIGHTS = [0.5, -0.25, 1.0, 0.0, 2.0]
VECTOR_OFFSET = 5.0


def vector_math(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dot product with fixed weights, sigmoid, shifted ReLU and leaky ReLU, and softmax of the first five features."""
    cols = LAB_FEATURES[:5]
    panels = distinct_panels(spark, base_dir).dropna(subset=cols)
    a = features_array(cols)
    d = dot(a, VECTOR_WEIGHTS)
    return panels.select(
        "sample_id",
        d.alias("dot"),
        sigmoid(d).alias("sig"),
        relu(d - VECTOR_OFFSET).alias("relu"),
        leaky_relu(d - VECTOR_OFFSET, 0.2).alias("leaky"),
        softmax(a).alias("softmax"),
    )


def map_party(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run a user function on party one's block (f01-f15) of the lab panel: here, per-sample block norms.

    The function is applied with ``mapInPandas`` to that party's columns only;
    any function from a pandas frame to a pandas frame of the declared schema works.
    """
    from partyframe.operators.udf import map_party as run_on_party

    panels = distinct_panels(spark, base_dir)

    def block_norm(pdf):
        import numpy as np
        import pandas as pd

        values = pdf[FIRST_HALF].to_numpy(dtype="float64")
        return pd.DataFrame({"sample_id": pdf["sample_id"], "norm": np.sqrt(np.nansum(values * values, axis=1))})

    return run_on_party(panels.select("sample_id", *FIRST_HALF), block_norm, "sample_id bigint, norm double")


def apply_joint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run a user function on both parties' aligned blocks: here, the margin of a fixed linear model.

    Party one holds f01-f15, party two f16-f30 and the label; the blocks are
    joined on sample_id and the function sees one aligned batch at a time.
    """
    from partyframe.operators.udf import apply_joint as run_joint

    panels = distinct_panels(spark, base_dir)
    one = panels.select("sample_id", *FIRST_HALF)
    two = panels.select("sample_id", *SECOND_HALF, "label")

    def joint_margin(pdf):
        import numpy as np
        import pandas as pd

        x = pdf[LAB_FEATURES].to_numpy(dtype="float64")
        weights = np.linspace(-1.0, 1.0, len(LAB_FEATURES))
        return pd.DataFrame({"sample_id": pdf["sample_id"], "margin": np.nansum(x * weights, axis=1), "label": pdf["label"]})

    return run_joint({"one": one, "two": two}, "sample_id", joint_margin, "sample_id bigint, margin double, label int")


_DISTINCT_PANELS = "WITH d AS (SELECT DISTINCT * FROM lab_panels)"
_FEATURE_LIST = ", ".join(LAB_FEATURES)

ROW_ID_SQL = f"""{_DISTINCT_PANELS}
SELECT sample_id, row_number() OVER (ORDER BY sample_id) AS row_no FROM d"""

SPLIT_ROWS_BY_RANGE_SQL = f"""{_DISTINCT_PANELS},
p AS (SELECT sample_id, row_number() OVER (ORDER BY sample_id) - 1 AS pos FROM d)
SELECT sample_id, CASE WHEN pos < 200 THEN 'alice' WHEN pos < 400 THEN 'bob' ELSE 'carol' END AS party FROM p"""

CROSS_PARTY_EXTREMA_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, min({c}) AS min_value, max({c}) AS max_value FROM lab_panels" for c in LAB_FEATURES
)

CONCAT_COLUMNS_SQL = f"""{_DISTINCT_PANELS}
SELECT sample_id, [{_FEATURE_LIST}]::DOUBLE[] AS features, label FROM d"""

MINMAX_SCALE_SQL = (
    f"{_DISTINCT_PANELS}, r AS (SELECT "
    + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in LAB_FEATURES)
    + " FROM d) SELECT sample_id, ["
    + ", ".join(
        f"CASE WHEN hi_{c} = lo_{c} THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END"
        for c in LAB_FEATURES
    )
    + "]::DOUBLE[] AS scaled FROM d, r"
)

ROW_MAX_NORMALIZE_SQL = f"""{_DISTINCT_PANELS},
v AS (SELECT sample_id, [{_FEATURE_LIST}]::DOUBLE[] AS x FROM d),
m AS (SELECT sample_id, x, list_max(list_transform(x, lambda e: abs(e))) AS peak FROM v)
SELECT sample_id, CASE WHEN peak IS NULL OR peak = 0 THEN x ELSE list_transform(x, lambda e: e / peak) END AS normalized FROM m"""

_DOT = " + ".join(f"{c} * {float(w)!r}" for c, w in zip(LAB_FEATURES[:5], VECTOR_WEIGHTS))

VECTOR_MATH_SQL = f"""{_DISTINCT_PANELS},
v AS (SELECT sample_id, CAST({_DOT} AS DOUBLE) AS dot, [{", ".join(LAB_FEATURES[:5])}]::DOUBLE[] AS a FROM d
      WHERE {" AND ".join(f"{c} IS NOT NULL" for c in LAB_FEATURES[:5])}),
e AS (SELECT *, list_transform(a, lambda x: exp(x - list_max(a))) AS ex FROM v)
SELECT sample_id, dot, 1.0 / (1.0 + exp(-dot)) AS sig, greatest(dot - {VECTOR_OFFSET!r}, 0.0) AS relu,
       CASE WHEN dot - {VECTOR_OFFSET!r} >= 0 THEN dot - {VECTOR_OFFSET!r} ELSE 0.2 * (dot - {VECTOR_OFFSET!r}) END AS leaky,
       list_transform(ex, lambda x: x / list_sum(ex)) AS softmax
FROM e"""

SPLIT_COLUMNS_SQL = f"""{_DISTINCT_PANELS}
SELECT sample_id, 'one' AS party, [{", ".join(FIRST_HALF)}]::DOUBLE[] AS features, CAST(NULL AS INTEGER) AS label FROM d
UNION ALL
SELECT sample_id, 'two' AS party, [{", ".join(SECOND_HALF)}]::DOUBLE[] AS features, label FROM d"""

SPLIT_GRID_SQL = f"""{_DISTINCT_PANELS},
p AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY sample_id) - 1 < 200 THEN 0
                     WHEN row_number() OVER (ORDER BY sample_id) - 1 < 400 THEN 1 ELSE 2 END AS block FROM d)
""" + "\nUNION ALL\n".join(
    f"SELECT sample_id, '{name}' AS party, CAST(block AS INTEGER) AS block, [{', '.join(cols)}]::DOUBLE[] AS features, "
    + ("label" if has_label else "CAST(NULL AS INTEGER) AS label")
    + " FROM p"
    for name, cols, has_label in GRID_PARTIES
)

READ_MIXED_BLOCKS_SQL = f"""{_DISTINCT_PANELS},
n AS (SELECT count(*) AS n FROM d),
c AS (SELECT n // 3 + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END AS b1,
             2 * (n // 3) + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END + CASE WHEN n % 3 > 1 THEN 1 ELSE 0 END AS b2 FROM n),
p AS (SELECT *, row_number() OVER (ORDER BY sample_id) - 1 AS pos FROM d)
SELECT sample_id, CAST(CASE WHEN pos < b1 THEN 0 WHEN pos < b2 THEN 1 ELSE 2 END AS INTEGER) AS block, {_FEATURE_LIST}, label
FROM p, c"""
