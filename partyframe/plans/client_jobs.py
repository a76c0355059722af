"""Jobs over the two-party bank client base: alignment, cleaning, encoding, binning, profiling.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the party
tables as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from partyframe.functions.hashing import seeded_uniform
from partyframe.operators import features as fe
from partyframe.operators import stats
from partyframe.operators.align import intersect_key, key_precheck
from partyframe.operators.ordering import seeded_order_positions
from partyframe.plans.clients import (
    CONTACT_COLUMNS,
    FLAG_CODES,
    FLAG_COLUMNS,
    EDUCATION_CODES,
    NUMERIC_FEATURES,
    PROFILE_ORDER,
    PROFILE_TEXT,
    SPLIT_SEED,
    TRAIN_SHARE,
    cleaned_features,
    clean_profiles,
    current_profiles,
    read_aligned,
    with_split,
)
from partyframe.operators.clean import map_values, trim_lower
from partyframe.sources.current_table import CurrentTable
from partyframe.sources.tables import read_table
from partyframe.session import scratch_path

CATEGORICAL_FEATURES = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome"]
PROFILE_NUMERIC = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def _train(df: DataFrame) -> DataFrame:
    return df.filter(seeded_uniform("uid", SPLIT_SEED) < F.lit(TRAIN_SHARE))


def aligned_client_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile and current valid contact of every client both parties hold, one row per uid."""
    return read_aligned(spark, base_dir)


def cleaned_client_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The aligned table with sentinels and categories as numbers and missing flags filled by mode."""
    return cleaned_features(read_aligned(spark, base_dir))


def profiles_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all profile versions into a current table keyed by uid, written as a new table version.

    Merging the same rows again yields the same table, because the merge keeps
    per uid the largest row by (loaded_at, balance, age) among old and new.
    """
    table = CurrentTable(spark, scratch_path(spark, "current_profiles"), "uid", PROFILE_ORDER)
    rows = clean_profiles(read_table(spark, base_dir, "bank_profiles"))
    table.merge(rows)
    return table.read()


def woe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of evidence and information value parts of occupation against the label."""
    woe = fe.woe_table(read_aligned(spark, base_dir), ["job"], "y")
    return woe.select(F.col("value").alias("job"), "rows", "positives", "woe", "iv_part")


def information_value_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categorical features ranked by information value against the label."""
    woe = fe.woe_table(read_aligned(spark, base_dir), CATEGORICAL_FEATURES, "y")
    return fe.information_values(woe).select("feature", "iv", F.col("groups").cast("bigint"), "rank")


def job_segment_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscription rate per occupation and loan status of aligned clients."""
    aligned = read_aligned(spark, base_dir)
    return aligned.groupBy("job", "loan").agg(
        F.count(F.lit(1)).cast("bigint").alias("clients"),
        F.sum("y").cast("bigint").alias("positives"),
        (F.sum("y") / F.count(F.lit(1))).alias("rate"),
    )


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 80/20 split of aligned clients that every party computes alike from the uid."""
    return with_split(read_aligned(spark, base_dir)).select("uid", "split")


def _balance_edges(aligned: DataFrame) -> list[float]:
    return fe.fit_equal_width(_train(aligned), "balance", 3)


def equal_width_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three equal-width balance bins between the training minimum and maximum; outer bins open."""
    aligned = read_aligned(spark, base_dir).select("uid", "balance")
    edges = _balance_edges(aligned)
    return aligned.select("uid", "balance", fe.bin_by_edges("balance", edges).alias("bin"))


def stability_index_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stability index of balance between training and test clients over three equal-width bins."""
    aligned = with_split(read_aligned(spark, base_dir).select("uid", "balance"))
    edges = _balance_edges(aligned)
    binned = aligned.withColumn("bin", fe.bin_by_edges("balance", edges))
    return stats.stability_index(binned.filter(F.col("split") == "train"), binned.filter(F.col("split") == "test"), "bin")


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric columns standardised with training means and population deviations."""
    aligned = read_aligned(spark, base_dir)
    scaler = fe.fit_standard(_train(aligned), NUMERIC_FEATURES)
    return aligned.select("uid", *[scaler.column(c).alias(f"z_{c}") for c in NUMERIC_FEATURES])


def table_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of each numeric column of the aligned clients."""
    return stats.table_statistics(read_aligned(spark, base_dir), [*PROFILE_NUMERIC, "y"])


def _complete_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    aligned = read_aligned(spark, base_dir).select(*PROFILE_NUMERIC)
    return aligned.dropna(subset=PROFILE_NUMERIC)


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-pairs Pearson correlation of the numeric features (label excluded)."""
    return stats.pearson_long(_complete_numeric(spark, base_dir), PROFILE_NUMERIC)


def vif(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance inflation factor of each numeric feature."""
    return stats.variance_inflation(_complete_numeric(spark, base_dir), PROFILE_NUMERIC)


def quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartile cut points (sketch_eps 0.25) of the numeric features, as tree split candidates."""
    aligned = read_aligned(spark, base_dir)
    cuts = fe.approx_split_points(aligned, NUMERIC_FEATURES, sketch_eps=0.25)
    rows = [(c, k + 1, float(v)) for c in NUMERIC_FEATURES for k, v in enumerate(cuts[c])]
    return spark.createDataFrame(rows, "feature string, k int, split double")


def column_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent cleaned value of each categorical profile column, with its count."""
    current = current_profiles(read_table(spark, base_dir, "bank_profiles"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in PROFILE_TEXT])
    counts = current.select(F.inline(pairs)).filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The count table has one row per column and category, so ranking it in a window is small.
    ranked = counts.withColumn(
        "__r", F.row_number().over(Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value")))
    )
    return ranked.filter(F.col("__r") == 1).select("column", F.col("value").alias("mode"), F.col("n").cast("bigint").alias("frequency"))


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupation coded 0..k-1 in code-point order of the cleaned categories."""
    current = current_profiles(read_table(spark, base_dir, "bank_profiles"))
    return fe.encode_labels(current.select("uid", "job"), fe.label_codes(current, ["job"]), {"job": "job_code"})


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marital status one-hot in long form: one row per client and level."""
    current = current_profiles(read_table(spark, base_dir, "bank_profiles"))
    levels = [v for v in fe.level_counts(current, ["marital"])["marital"] if v is not None]
    return fe.one_hot_long(current, "uid", "marital", levels)


def replace_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Education levels and yes/no flags as numbers; the unknown sentinel becomes missing."""
    profiles = read_table(spark, base_dir, "bank_profiles")
    cleaned = profiles.withColumns({c: trim_lower(c) for c in ["education", *FLAG_COLUMNS]})
    return cleaned.select(
        "uid",
        "loaded_at",
        map_values("education", EDUCATION_CODES, "int").alias("education"),
        *[map_values(c, FLAG_CODES, "int").alias(c) for c in FLAG_COLUMNS],
    )


def sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 90% sample of the current profiles, without replacement."""
    current = current_profiles(read_table(spark, base_dir, "bank_profiles"))
    return current.filter(seeded_uniform("uid", SPLIT_SEED) < F.lit(0.9)).select("uid", "loaded_at")


def select_party_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party bob's view of the aligned clients: his contact columns and the label he holds."""
    return read_aligned(spark, base_dir).select("uid", *CONTACT_COLUMNS)


def month_start_utc(ts):
    """The UTC calendar month start of a timestamp, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.timestamp_micros(F.unix_date(F.trunc(day, "month")).cast("bigint") * F.lit(86_400_000_000))


def intersect_composite_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match profile and contact rows on (uid, loading month), comparing key parts separately."""
    def keyed(name: str, count_name: str) -> DataFrame:
        df = read_table(spark, base_dir, name)
        return df.groupBy("uid", month_start_utc(F.col("loaded_at")).alias("load_month")).agg(
            F.count(F.lit(1)).alias(count_name)
        )

    p = keyed("bank_profiles", "profile_rows")
    c = keyed("bank_contacts", "contact_rows")
    return p.join(c, ["uid", "load_month"], "inner").select("uid", "load_month", "profile_rows", "contact_rows")


def party_intersection_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Intersect alice's profiles with bob's contacts on uid and deliver alice's rows as sorted CSV.

    Both inputs are checked first (null and repeated uids per party); the
    receiver's rows are written, sorted by uid, as headed CSV in its own
    folder, next to a per-party report of input and matched rows. Returns the
    delivered rows as read back from the receiver's folder.
    """
    from partyframe.sources.csv_io import read_party_csv, write_party_csv
    from partyframe.sources.tables import BANK_PROFILES_SCHEMA

    root = out_dir or scratch_path(spark, "intersection")
    profiles = read_table(spark, base_dir, "bank_profiles")
    contacts = read_table(spark, base_dir, "bank_contacts")
    both = profiles.select("uid", F.lit("alice").alias("party")).unionByName(contacts.select("uid", F.lit("bob").alias("party")))
    key_precheck(both, "uid", "party").write.parquet(f"{root}/precheck")
    alice_rows, bob_rows = intersect_key(profiles, contacts, "uid")
    report = alice_rows.groupBy().count().select(F.lit("alice").alias("party"), F.col("count").alias("matched_rows")).unionByName(
        bob_rows.groupBy().count().select(F.lit("bob").alias("party"), F.col("count").alias("matched_rows"))
    )
    inputs = both.groupBy("party").agg(F.count(F.lit(1)).alias("input_rows"))
    inputs.join(report, "party").write.parquet(f"{root}/report")
    write_party_csv(alice_rows.sortWithinPartitions("uid").repartitionByRange("uid").sortWithinPartitions("uid"), f"{root}/alice")
    return read_party_csv(spark, f"{root}/alice", BANK_PROFILES_SCHEMA).orderBy("uid")


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training clients cut into mini-batches of 1,024 in the seeded order (u, then uid)."""
    train = _train(read_aligned(spark, base_dir).select("uid"))
    positioned = seeded_order_positions(train, "uid", SPLIT_SEED)
    return positioned.select("uid", F.floor(F.col("position") / 1024).cast("bigint").alias("batch"))


def _duration_bins(aligned: DataFrame) -> list[dict]:
    return fe.fit_chimerge(_train(aligned), "duration", "y", target_bins=4)


def chimerge_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four supervised duration bins by ChiMerge against the label, fitted on training clients."""
    aligned = read_aligned(spark, base_dir).select("uid", "duration", "y")
    bins = _duration_bins(aligned)
    rows = [(b["bin_no"], b["lo"], b["hi"], b["rows"], b["positives"]) for b in bins]
    return spark.createDataFrame(rows, "bin_no int, lo double, hi double, rows bigint, positives bigint")


def _duration_rules(aligned: DataFrame) -> list[dict]:
    bins = _duration_bins(aligned)
    woe = fe.bin_woe(bins)
    return [{**b, "woe": woe[b["bin_no"]]} for b in bins]


def woe_substitute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each aligned client's duration replaced by the WOE of its ChiMerge bin (fitted on training clients)."""
    aligned = read_aligned(spark, base_dir).select("uid", "duration", "y")
    return substitute_duration(aligned, _duration_rules(aligned))


def substitute_duration(aligned: DataFrame, rules: list[dict]) -> DataFrame:
    """uid, bin_no and duration_woe under fitted or reloaded rules."""
    duration = F.col("duration").cast("double")
    return aligned.select("uid", fe.bin_number(duration, rules).alias("bin_no"), fe.woe_of_bins(duration, rules).alias("duration_woe"))


def woe_rules_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The fitted duration rules saved as a table and read back, ready to substitute new clients without a fit."""
    path = path or scratch_path(spark, "woe_rules")
    rules = _duration_rules(read_aligned(spark, base_dir).select("uid", "duration", "y"))
    rows = [("duration", r["bin_no"], r["lo"], r["hi"], r["woe"]) for r in rules]
    spark.createDataFrame(rows, "feature string, bin_no int, lo double, hi double, woe double").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)
