"""Streamed upserts equal the batch result, whatever the arrival order and batch sizes, and replays change nothing."""

import datetime as dt

from compare import assert_same
from partyframe.plans.clients import PROFILE_COLUMNS, PROFILE_ORDER, current_profiles
from partyframe.sources.tables import BANK_PROFILES_SCHEMA
from partyframe.streaming.upserts import profiles_batch, upsert_stream


def _ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


# Made-up client versions: uid 1 gets a newer version in file 1 and an older one arriving later in file 3;
# uid 2 has an exact copy; uid 3 ties on loaded_at (larger balance wins); uid 4 has an impossible age.
FILES = [
    [(1, 30, " Manager", "married", "tertiary", "no", 100, "yes", "no", _ts(5)),
     (2, 41, "clerk", "single", None, "no", 5, "no", "no", _ts(1))],
    [(2, 41, "clerk", "single", None, "no", 5, "no", "no", _ts(1)),
     (3, 50, "retired", "Married ", "primary", "unknown", 7, "no", None, _ts(2)),
     (3, 50, "retired", "married", "primary", "unknown", 9, "no", None, _ts(2))],
    [(1, 29, "student", "single", "secondary", "no", 1, "no", "no", _ts(4)),
     (4, 150, "technician", "divorced", "secondary", "yes", None, "yes", "yes", _ts(3, 6))],
]


def _write_files(spark, folder):
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, BANK_PROFILES_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_stream_equals_batch_and_replay_is_a_no_op(spark, tmp_path):
    source = str(tmp_path / "profiles")
    _write_files(spark, source)
    files = f"{source}/part*/*.parquet"
    root = str(tmp_path / "current")
    table = upsert_stream(spark, files, BANK_PROFILES_SCHEMA, root, "uid", PROFILE_ORDER, profiles_batch, max_files_per_trigger=1)
    streamed = table.read().select(*PROFILE_COLUMNS, "loaded_at")
    batch = current_profiles(spark.read.schema(BANK_PROFILES_SCHEMA).parquet(files)).select(*PROFILE_COLUMNS, "loaded_at")
    assert_same(streamed, batch.toPandas())
    got = {r["uid"]: r for r in streamed.collect()}
    assert got[1]["job"] == "manager" and got[1]["balance"] == 100
    assert got[3]["balance"] == 9 and got[3]["marital"] == "married"
    assert got[4]["age"] is None
    version = table.latest_version()

    again = upsert_stream(spark, files, BANK_PROFILES_SCHEMA, root, "uid", PROFILE_ORDER, profiles_batch, max_files_per_trigger=1)
    assert again.latest_version() == version
    again.merge(profiles_batch(spark.read.schema(BANK_PROFILES_SCHEMA).parquet(files))[0])
    assert_same(again.read().select(*PROFILE_COLUMNS, "loaded_at"), batch.toPandas())
