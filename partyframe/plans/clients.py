"""The bank client base held by two parties: current rows per party and their alignment.

Party alice holds ``bank_profiles`` (who the client is), party bob holds
``bank_contacts`` (the campaign and its label). Each party first reduces its
table to one current, cleaned row per client; the aligned table is their join
on ``uid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.functions.hashing import seeded_uniform
from partyframe.operators.align import align_on_key
from partyframe.operators.clean import latest_per_key, map_values, trim_lower
from partyframe.sources.tables import read_table

PROFILE_TEXT = ["job", "marital", "education", "credit_default", "housing", "loan"]
CONTACT_TEXT = ["contact", "month", "poutcome", "y"]
PROFILE_COLUMNS = ["uid", "age", "job", "marital", "education", "credit_default", "balance", "housing", "loan"]
CONTACT_COLUMNS = ["contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome", "y"]
ALIGNED_COLUMNS = PROFILE_COLUMNS + CONTACT_COLUMNS

# Month abbreviations in calendar order; position + 1 is the month number.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Ordinal codes of education levels, and of yes/no flags.
EDUCATION_CODES = {"primary": 1, "secondary": 2, "tertiary": 3}
FLAG_CODES = {"no": 0, "yes": 1}
FLAG_COLUMNS = ["credit_default", "housing", "loan"]

PROFILE_ORDER = ["loaded_at", "balance", "age"]
CONTACT_ORDER = ["loaded_at", "campaign", "duration"]
NUMERIC_FEATURES = ["age", "balance", "duration", "campaign", "pdays", "previous"]
SPLIT_SEED = 1234
TRAIN_SHARE = 0.8


def clean_age(age: Column) -> Column:
    """Ages outside 18 to 100 are impossible readings and become null."""
    return F.when((age >= 18) & (age <= 100), age).otherwise(F.lit(None).cast("int"))


def current_profiles(profiles: DataFrame) -> DataFrame:
    """One cleaned row per uid: the latest ``loaded_at``; ties larger balance, then larger age.

    Text is trimmed and lower-cased and impossible ages become null. File
    order never matters, so a late-arriving older version cannot win.
    """
    return latest_per_key(clean_profiles(profiles), "uid", PROFILE_ORDER)


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Profile rows with text trimmed and lower-cased and impossible ages null."""
    cleaned = profiles.withColumns({c: trim_lower(c) for c in PROFILE_TEXT})
    return cleaned.withColumn("age", clean_age(F.col("age"))).select(*PROFILE_COLUMNS, "loaded_at")


def contact_problem(y: Column, month: Column, duration: Column) -> Column:
    """Why a cleaned contact row is invalid, or null when it is valid."""
    return (
        F.when(~y.isin("yes", "no") | y.isNull(), F.lit("label not yes or no"))
        .when(~month.isin(*MONTHS) | month.isNull(), F.lit("month not jan to dec"))
        .when(duration.isNull(), F.lit("duration missing"))
        .when(duration < 0, F.lit("duration negative"))
    )


def checked_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts with text cleaned and a ``problem`` column (null for valid rows)."""
    cleaned = contacts.withColumns({c: trim_lower(c) for c in CONTACT_TEXT})
    return cleaned.withColumn("problem", contact_problem(F.col("y"), F.col("month"), F.col("duration")))


def current_contacts(contacts: DataFrame) -> DataFrame:
    """One current valid contact per uid; y as 1 for yes and 0 for no.

    Valid rows only; the latest ``loaded_at`` wins, ties the larger campaign,
    then the larger duration.
    """
    valid = checked_contacts(contacts).filter(F.col("problem").isNull()).drop("problem")
    valid = valid.withColumn("y", map_values("y", FLAG_CODES, "int"))
    latest = latest_per_key(valid, "uid", CONTACT_ORDER)
    return latest.select("uid", *CONTACT_COLUMNS, "loaded_at")


def aligned_clients(profiles: DataFrame, contacts: DataFrame, contact_time: str | None = None) -> DataFrame:
    """One row per uid held by both parties, with both parties' current columns.

    ``contact_time`` names an extra column for when the current contact was loaded.
    """
    left = current_profiles(profiles).drop("loaded_at")
    right = current_contacts(contacts)
    right = right.withColumnRenamed("loaded_at", contact_time) if contact_time else right.drop("loaded_at")
    # Both sides have one row per uid by construction.
    return align_on_key(left, right, "uid", validate=False).select(*ALIGNED_COLUMNS, *([contact_time] if contact_time else []))


def read_aligned(spark: SparkSession, base_dir: str, contact_time: str | None = None) -> DataFrame:
    return aligned_clients(read_table(spark, base_dir, "bank_profiles"), read_table(spark, base_dir, "bank_contacts"), contact_time)


def encode_client_categories(aligned: DataFrame) -> DataFrame:
    """Sentinels and categories to numbers: education 1-3, yes/no flags 1/0, month 1-12.

    ``unknown``, null and any other text become null.
    """
    return aligned.withColumns(
        {
            "education": map_values("education", EDUCATION_CODES, "int"),
            **{c: map_values(c, FLAG_CODES, "int") for c in FLAG_COLUMNS},
            "month": map_values("month", {m: i + 1 for i, m in enumerate(MONTHS)}, "int"),
        }
    )


def cleaned_features(aligned: DataFrame) -> DataFrame:
    """Encoded client features with null education and flags filled by each column's mode."""
    from partyframe.operators.clean import fill_mode

    encoded = encode_client_categories(aligned)
    return fill_mode(encoded, ["education", *FLAG_COLUMNS]).select(*aligned.columns)


def with_split(df: DataFrame, key: str = "uid") -> DataFrame:
    """Add ``u`` and ``split`` ('train' below 0.8, else 'test') from the seeded key hash."""
    u = seeded_uniform(key, SPLIT_SEED)
    return df.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") < F.lit(TRAIN_SHARE), F.lit("train")).otherwise(F.lit("test"))
    )
