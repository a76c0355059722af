"""Client lists as CSV text, intersections delivered to receivers, and image datasets."""

import numpy as np
from partyframe.operators.deliver import deliver_intersection
from partyframe.plans import handover_jobs
from partyframe.sources.csv_texts import read_csv_texts

# A made-up file: CRLF and LF, a blank line, an unknown column, columns out of order and deliberately broken lines.
LINES = [
    'note;"age";client_id;job',
    "",
    'x; 41 ;7;"a;""b"""\r',
    "x;;8;",
    'x;4.5;99999999999999999999;""',
    "x;+5;-9",
    'x;5;9;"open',
    'x;5;9;"closed"text',
    'x;3000000000;10;b"c',
]


def test_csv_texts_keep_every_line(spark):
    files = spark.createDataFrame([(1, "\n".join(LINES)), (2, None), (3, ""), (4, "client_id\n5\n")], "file_id long, content string")
    got = read_csv_texts(files, "file_id", "content", handover_jobs.CLIENT_LIST_SCHEMA)
    rows = [tuple(r) for r in got.select("line_no", "client_id", "age", "job", "marital", "failed", "failed_rows").filter("file_id = 1").orderBy("line_no").collect()]
    assert rows == [
        (3, 7, 41, 'a;"b"', None, False, 5),
        (4, 8, None, None, None, False, 5),
        (5, None, None, None, None, True, 5),
        (6, None, None, None, None, True, 5),
        (7, None, None, None, None, True, 5),
        (8, None, None, None, None, True, 5),
        (9, 10, None, 'b"c', None, True, 5),
    ]
    assert [r["client_id"] for r in got.filter("file_id > 1").collect()] == [5]


def test_each_receiver_gets_its_own_rows(spark, tmp_path):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "client long, text string")
    right = spark.createDataFrame([(1, 5), (3, 6), (None, 7)], "uid int, amount int")
    tables, keys = {"alice": left, "bob": right}, {"alice": "client", "bob": "uid"}
    both = deliver_intersection(spark, tables, keys, str(tmp_path / "both"))
    assert [tuple(r) for r in both["alice"].collect()] == [(1, "a"), (1, "a")]
    assert [tuple(r) for r in both["bob"].collect()] == [(1, 5)]
    one = deliver_intersection(spark, tables, keys, str(tmp_path / "one"), receivers=["bob"])
    assert one["alice"].count() == 0 and one["alice"].columns == left.columns and one["bob"].count() == 1


def test_client_lists_and_contacts_share_their_keys(spark, sf_dir):
    clients = {r["client_id"] for r in handover_jobs.csv_party_scan(spark, sf_dir).select("client_id").collect()}
    contacts = {r["uid"] for r in spark.read.parquet(f"{sf_dir}/bank_contacts.parquet").select("uid").collect()}
    rows = handover_jobs.csv_intersection_to_all(spark, sf_dir).collect()
    for party in ("alice", "bob"):
        assert {r["client_id"] for r in rows if r["party"] == party} == (clients & contacts) - {None}


def _sampled(image, height, width):
    """Bilinear values pixel by pixel."""
    h, w, channels = image.shape
    out = np.zeros((height, width, channels))
    for r in range(height):
        for c in range(width):
            y, x = min(max((r + 0.5) * h / height - 0.5, 0), h - 1), min(max((c + 0.5) * w / width - 0.5, 0), w - 1)
            i, j = int(y), int(x)
            k, m = min(i + 1, h - 1), min(j + 1, w - 1)
            top = image[i, j] * (1 - x + j) + image[i, m] * (x - j)
            out[r, c] = top * (1 - y + i) + (image[k, j] * (1 - x + j) + image[k, m] * (x - j)) * (y - i)
    return out
