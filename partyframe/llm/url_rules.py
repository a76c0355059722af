"""Allow and block rules for URLs, by a sort-merge range join with SQL functions alone.

With its labels reversed, a host and all its subdomains are one interval of
sorted keys. Intervals of rules nest, so one pass over all keys in order knows
the open rules as a stack. Spark sorts rules and URLs together into ranges; each
range starts with the stack that the ranges before it leave.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partyframe.llm.storage import materialise

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the next ``/``, ``?`` or ``#``, in lower case, and from there to ``?`` or ``#``; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _interval_key(path: Column, host: Column) -> Column:
    """Rule path, then the host from its last label on, each label closed by a dot."""
    return F.concat(path, F.lit("\x00"), F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def judge_urls(spark: SparkSession, pages: DataFrame, page: str, url: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page, host, path, rule, verdict) for every row of ``pages``.

    ``rules``: (verdict, host, path). A rule fits URLs of its host and all subdomains
    whose path starts with its own. The longest wins, counting host and path, then the
    longer host; of rules alike but for the verdict, ``block``. Others get ``default``
    and a null rule. A null URL has an empty host and path.
    """
    host, path = host_and_path(F.col(url))
    rows = materialise(spark, pages.select(F.monotonically_increasing_id().alias("row"), F.col(page).alias("page"), host.alias("host"), path.alias("path")), "urls")
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), F.concat("host", "path").alias("name"), "verdict")
    key = _interval_key(F.col("path"), F.col("host"))
    opens = rules.select(key.alias("key"), F.lit(1).alias("step"), rule.alias("rule"), F.lit(None).cast("long").alias("row"))
    closes = rules.select(F.regexp_replace(key, r"\.$", "/").alias("key"), F.lit(-1).alias("step"), F.lit(None).cast(opens.schema["rule"].dataType).alias("rule"), F.lit(None).cast("long").alias("row"))

    paths = rules.select(F.col("path").alias("start")).distinct()
    lengths = sorted(r[0] for r in paths.select(F.length("start")).distinct().collect())  # no more than the longest rule path has characters
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substr(F.col("path"), F.lit(1), n))
    probes = rows.select("row", "host", F.explode(starts).alias("start")).join(paths, "start", "left_semi")
    asked = probes.select(_interval_key(F.col("start"), F.col("host")).alias("key"), F.lit(0).alias("step"), F.lit(None).cast(opens.schema["rule"].dataType).alias("rule"), "row")

    order = ["key", F.desc("step"), F.xxhash64("row")]  # the last deals out a URL that many pages share
    events = opens.union(closes).union(asked).repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    events = materialise(spark, events, "url-events")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each part
    carried = events.groupBy("part").agg(F.sum("step").alias("sum")).select("part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    deep = events.withColumn("depth", F.sum("step").over(within)).join(carried, "part").withColumn("depth", F.col("depth") + F.col("base"))
    top = deep.withColumn("top", F.last("rule", ignorenulls=True).over(Window.partitionBy("part", "depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    left = deep.groupBy("part", "depth").agg(F.max_by("rule", F.when(F.col("rule").isNotNull(), F.col("key"))).alias("rule"))  # the last rule opened at each depth
    earlier = Window.partitionBy("depth").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left = left.select("part", "depth", F.last("rule", ignorenulls=True).over(earlier).alias("from_before"))
    fits = top.where("row is not null and depth > 0").join(left, ["part", "depth"]).select("row", F.coalesce("top", "from_before").alias("rule"))
    best = fits.groupBy("row").agg(F.max("rule").alias("rule"))
    return rows.join(best, "row", "left").select("page", "host", "path", F.col("rule.name").alias("rule"), F.coalesce("rule.verdict", F.lit(default)).alias("verdict"))
