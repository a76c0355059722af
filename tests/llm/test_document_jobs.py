"""The document jobs return what plain Python finds in the same folder, on small rows made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from partyframe.llm import document_jobs as jobs
from partyframe.llm.tokens import vocabulary

LOWER = {c: c + 32 for c in range(65, 91)}
WORDS = "river Stone cloud maple seven quiet letter engine violet harbor lantern ember willow copper meadow é日本".split()
PASSAGE = "every made up question of this small test has more than ten words in it"
# made-up contacts, with the usual test number for cards
CONTACTS = {"email": "a.b@c.de", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+1 555 0100200"}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    some = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(40)]
    some += [some[0], some[1] + "\n", None, "", " \t", " ".join(rng.choices(WORDS, k=5000))]
    some += [f"é {PASSAGE.upper()}. quiet", "write: " + ", ".join(CONTACTS.values()), ", ".join(reversed(CONTACTS.values())) + " é"]
    return dict(zip(rng.sample(range(1000), len(some)), some))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5).write.parquet(f"{path}/documents.parquet")
    items = [("b", PASSAGE), ("a", "test has more"), ("c", "never seen here"), ("d", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_packed_pieces_hold_all_tokens(spark, folder, texts):
    rows = jobs.packed_documents(spark, folder).toPandas()
    tokenizer = Tokenizer.from_file(vocabulary())
    for doc_id, text in texts.items():
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], 0
        for i, r in enumerate(rows[rows["doc_id"] == doc_id].sort_values("piece").itertuples()):
            part = np.array(ids[at : at + r.length], "<u4")
            assert (r.piece, r.start, r.ids_crc32) == (i, at, zlib.crc32(part.tobytes())) and (i == 0 or r.length == 2048)
            at += r.length
        assert at == len(ids) and (len(ids) > 2048 or i == 0)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 2048


def test_contacts_are_counted_and_placed(spark, folder, texts):
    for r in jobs.personal_data(spark, folder).collect():
        text = texts[r["doc_id"]] or ""
        places = [f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in CONTACTS.items() if value in text]
        assert (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) == ((1,) * 4 if places else (0,) * 4)
        assert r["base_sha256"] == sha256(",".join(places)) and r["spans"] == ",".join(places)


def test_benchmark_items_are_named(spark, folder, texts):
    for r in jobs.contaminated_documents(spark, folder).collect():
        held = PASSAGE in (texts[r["doc_id"]] or "").lower()
        assert (r["n_hit"], r["n_items"], r["contaminated"]) == ((len(PASSAGE.split()), 2, True) if held else (0, 0, False))
        assert r["items_sha256"] == sha256("a,b" if held else "")


def test_edited_texts_take_half_of_the_next_document(spark, folder, texts):
    rows = {r["doc_id"]: r for r in jobs.document_fingerprints(spark, folder).collect()}
    ids = sorted(texts, reverse=True)
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[doc_id] or "", len(texts[doc_id] or "") // 2
        assert rows[doc_id]["n_chars"] == len(text)
        assert rows[doc_id]["edited_sha256"] == sha256(text[: len(text) - half] + (texts[after] or "")[:half])


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    hashes = [xxhash.xxh64(" ".join(words[i : i + 3]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_share_the_smallest_id(spark, folder, texts):
    prints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in prints}


def test_classifiers_mark_what_they_did_not_learn_from(spark, sf_dir):
    fold = lambda doc_id, folds: zlib.crc32(str(doc_id).encode()) % folds
    langs = {r["doc_id"]: r["lang"] for r in jobs.documents(spark, sf_dir).collect()}
    told = jobs.document_languages(spark, sf_dir).collect()
    assert len(told) == len(langs) and all(r["held_out"] == (fold(r["doc_id"], 5) == 0) for r in told)
    unseen = [r["lang_pred"] == langs[r["doc_id"]] for r in told if r["held_out"] and langs[r["doc_id"]]]
    assert np.mean(unseen) >= 0.9
    scored = jobs.document_quality(spark, sf_dir).collect()
    assert len(scored) == len(langs) and all(r["held_out"] == (fold(r["doc_id"], 4) == 2) for r in scored)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in scored)
