"""Streaming jobs: party tables arriving as streams, merged into current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.plans.client_sql import CURRENT_CONTACTS_CTE, PROFILES_UPSERT_LATEST_SQL
from partyframe.plans.clients import CONTACT_COLUMNS, CONTACT_ORDER, PROFILE_COLUMNS, PROFILE_ORDER
from partyframe.session import scratch_path
from partyframe.sources.tables import BANK_CONTACTS_SCHEMA, BANK_PROFILES_SCHEMA, table_path
from partyframe.streaming.upserts import contacts_batch, profiles_batch, upsert_stream

def stream_source(base_dir: str, name: str) -> str:
    """The stream path of a table: a file source needs a folder or a glob, so a single file is named by a one-file glob."""
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


CONTACTS_STREAM_INGEST_SQL = f"WITH {CURRENT_CONTACTS_CTE} SELECT * FROM cur_con"
PROFILES_STREAM_MERGE_SQL = PROFILES_UPSERT_LATEST_SQL


def contacts_stream_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream bank contacts into a current valid contact per uid; invalid rows quarantined with a reason."""
    root = root or scratch_path(spark, "contacts_stream")
    table = upsert_stream(
        spark, stream_source(base_dir, "bank_contacts"), BANK_CONTACTS_SCHEMA, root, "uid", CONTACT_ORDER, contacts_batch
    )
    return table.read().select("uid", *CONTACT_COLUMNS, "loaded_at")


def contacts_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    from partyframe.sources.current_table import CurrentTable

    return CurrentTable(spark, f"{root}/table", "uid", CONTACT_ORDER).read_side("quarantine")


def profiles_stream_merge(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream bank profiles into the current profile table; a late older version never wins."""
    root = root or scratch_path(spark, "profiles_stream")
    table = upsert_stream(
        spark, stream_source(base_dir, "bank_profiles"), BANK_PROFILES_SCHEMA, root, "uid", PROFILE_ORDER, profiles_batch
    )
    return table.read().select(*PROFILE_COLUMNS, "loaded_at")
