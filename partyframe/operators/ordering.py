"""Row order made explicit: global positions, running totals, seeded splits, samples and batches.

Spark rows have no order, so every positional operator here takes an
explicit order. Global positions and running totals never use an
unpartitioned window (which would pull all rows into one task). Instead the
rows are range-partitioned on the full order (the range sampler splits even a
heavy first key by the later keys), sorted inside each partition and written
to the checkpoint folder, which fixes partition contents. A small table of
per-partition counts (one row per partition and group) then gives each
partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from partyframe.functions.hashing import seeded_uniform
from partyframe.session import checkpoint_root


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _sorted_partitions(df: DataFrame, order: Sequence[Column | str], num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _as_cols(order)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    return ranged.checkpoint(eager=True)


def global_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    out: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based position by ``order`` within each ``partition_by`` group (or globally).

    ``order`` must make rows unique (end it with a key) for positions to be
    deterministic. Positions are exact and dense.
    """
    groups = list(partition_by)
    fixed = _sorted_partitions(df, [*groups, *order], num_partitions)
    tagged = fixed.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("__pid", *groups).agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    joined = tagged.join(F.broadcast(offsets), ["__pid", *groups], "inner")
    positioned = joined.withColumn(out, (F.col("__offset") + F.col("__mid") - F.col("__first")).cast("bigint"))
    return positioned.drop("__pid", "__mid", "__first", "__offset")


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    value_cols: Sequence[str],
    suffix: str = "_cum",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` in ``order`` over the whole table.

    Each sorted partition is summed with NumPy over Arrow batches; the totals
    of earlier partitions (one small row per partition) are added after.
    """
    fixed = _sorted_partitions(df, order, num_partitions)
    tagged = fixed.withColumn("__pid", F.spark_partition_id())
    schema = T.StructType(
        tagged.schema.fields + [T.StructField(f"{c}{suffix}", T.DoubleType()) for c in value_cols]
    )

    def local_cumsum(batches):
        carry = np.zeros(len(value_cols))
        for batch in batches:
            arrays = list(batch.columns)
            for i, c in enumerate(value_cols):
                values = np.nan_to_num(batch.column(c).to_numpy(zero_copy_only=False).astype("float64"))
                cum = np.cumsum(values) + carry[i]
                if len(values):
                    carry[i] = cum[-1]
                arrays.append(pa.array(cum, type=pa.float64()))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([*batch.schema, *[pa.field(f"{c}{suffix}", pa.float64()) for c in value_cols]]))

    local = tagged.mapInArrow(local_cumsum, schema)
    totals = tagged.groupBy("__pid").agg(*[F.sum(F.col(c).cast("double")).alias(f"__t_{c}") for c in value_cols])
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__pid", *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0.0)).alias(f"__o_{c}") for c in value_cols]
    )
    joined = local.join(F.broadcast(offsets), "__pid", "inner")
    return joined.withColumns(
        {f"{c}{suffix}": F.col(f"{c}{suffix}") + F.col(f"__o_{c}") for c in value_cols}
    ).drop("__pid", *[f"__o_{c}" for c in value_cols])


def seeded_order_positions(df: DataFrame, key: str, seed: int = 1234, out: str = "position") -> DataFrame:
    """0-based positions in the seeded order: by the key's seeded uniform, ties by key."""
    with_u = df.withColumn("__u", seeded_uniform(key, seed))
    return global_positions(with_u, ["__u", key], out=out).drop("__u")


def assign_by_fraction(key: str, shares: Sequence[tuple[str, float]], seed: int = 1234) -> Column:
    """The party a key falls to when parties take consecutive shares of the seeded uniform."""
    u = seeded_uniform(key, seed)
    expr = None
    upper = 0.0
    for name, share in shares[:-1]:
        upper += share
        expr = F.when(u < F.lit(upper), F.lit(name)) if expr is None else expr.when(u < F.lit(upper), F.lit(name))
    last = F.lit(shares[-1][0])
    return last if expr is None else expr.otherwise(last)


def assign_by_ranges(position: Column | str, ranges: Sequence[tuple[str, int, int | None]]) -> Column:
    """The party of a 0-based position under half-open ranges ``(name, start, end)``; end None is open."""
    pos = F.col(position) if isinstance(position, str) else position
    expr = None
    for name, start, end in ranges:
        cond = pos >= F.lit(start)
        if end is not None:
            cond = cond & (pos < F.lit(end))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def head_rows(df: DataFrame, order: Sequence[str], start: int, count: int, out: str = "position") -> DataFrame:
    """The rows at positions ``start`` to ``start + count - 1`` in ``order``.

    A top-k (each partition keeps its first ``start + count`` rows before one
    small merge), then positions over those few rows only.
    """
    top = df.orderBy(*order).limit(start + count)
    ranked = top.withColumn(out, (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint"))
    return ranked.filter(F.col(out) >= start)
