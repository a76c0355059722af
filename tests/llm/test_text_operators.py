"""Corpus operators against brute force, on small rows made up for the tests."""

import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partyframe.llm import simple8b
from partyframe.llm.chunking import chunk_sets, edited, fingerprint_with_edits, likeness
from partyframe.llm.decontamination import benchmark_hits
from partyframe.llm.language import fit_languages, predict_languages
from partyframe.llm.packing import best_fit, cut_pieces, evolve, pack
from partyframe.llm.pii import KINDS, find_personal_data, redact
from partyframe.llm.quality import fit_quality, score_quality
from partyframe.llm.simhash import fingerprint, near_duplicate_components, plan_masks
from partyframe.llm.token_files import read_token_files, write_token_files
from partyframe.llm.tokens import encoder, vocabulary
from partyframe.session import scratch_path

WORDS = "the of and tion ing river stone cloud maple seven quiet letter engine violet harbor lantern ember willow copper meadow".split()


def _texts(n, seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(n)]
    return [*texts, texts[0], texts[0] + " ember", None, "", "   ", "é日本 ß", " ".join(rng.choices(WORDS, k=20_000))]


@pytest.fixture(scope="module")
def docs(spark):
    # clashing names: columns that the operators add or use themselves
    rows = [(i, t, "x", i, 1.5) for i, t in enumerate(_texts(60))]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, length long, score double")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 1025, 9000):
        for bits in (1, 7, 16, 60, 64):
            numbers = rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2) >> np.uint64(64 - bits)
            words, blocks = simple8b.encode(numbers)
            assert (simple8b.decode(words, blocks, n) == numbers).all()


def test_cached_words_give_the_ids_of_the_whole_text():
    rng, letters = random.Random(2), "aB1'sdé ß\n\t  .,- ×日\x1c\x85́½"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(3000)] + ["<|endoftext|> a", None]
    texts += [f"{a}<|endoftext|>{b}" for a in ("a ", "a  ", "a b", "a 1\n", "a \n ") for b in ("", " b", "  b", "b c", "<|endoftext|> d")]
    own = encoder(vocabulary())
    whole = Tokenizer.from_file(vocabulary()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(i, "<u4").tolist() for i in own.encode(texts)] == [e.ids for e in whole]


def test_token_files_return_what_was_written(spark, docs, no_docs):
    files = write_token_files(spark, docs, "doc_id", "text", vocabulary(), 2, scratch_path(spark, "ids"))
    got = sorted(map(tuple, read_token_files(spark, files).collect()))
    at, expected, fresh = 0, [], Tokenizer.from_file(vocabulary())
    for row in docs.orderBy("doc_id").collect():
        ids = fresh.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        expected.append((row["doc_id"], at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert got == expected
    assert read_token_files(spark, write_token_files(spark, no_docs, "doc_id", "text", vocabulary(), 2, scratch_path(spark, "ids"))).count() == 0


def test_packing_is_gapless_and_tight(spark, docs, no_docs):
    pieces = cut_pieces(docs.union(docs.limit(3)), "doc_id", "text", vocabulary(), 0, 256)
    rows = pack(spark, pieces, 256).toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == pieces.count()
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (rows["offset"] == before).all() and rows.groupby("sequence_id")["length"].sum().max() <= 256
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 256) + 1
    assert (rows[rows["piece"] > 0]["length"] == 256).all()
    assert pack(spark, cut_pieces(no_docs, "doc_id", "text", vocabulary(), 0, 256), 256).count() == 0


def test_masks_cover_every_pair_within_three_bits():
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 1 << 63, 500).astype(np.uint64)
    for total in (500, 10**9):
        masks = plan_masks(prints, total, 3)
        for _ in range(3000):
            flipped = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(m & flipped == 0 for m in masks)


def test_near_duplicates_are_the_components_of_all_close_pairs(spark, docs, no_docs):
    got = {r["key"]: r["component"] for r in near_duplicate_components(spark, docs, "doc_id", "text").collect()}
    prints = {r["doc_id"]: fingerprint(r["text"], 3) for r in docs.collect()}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert got == component
    assert near_duplicate_components(spark, no_docs, "doc_id", "text").count() == 0


def test_edited_fingerprints(spark, docs, no_docs):
    rows = {r["key"]: r for r in fingerprint_with_edits(spark, docs, "doc_id", "text").collect()}
    texts = [(r["doc_id"], r["text"] or "") for r in docs.orderBy(F.desc("doc_id")).collect()]
    for (key, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        own, new, then = (set(c.tolist()) for c in (chunk_sets([t])[0] for t in (text, edited(text, after), after)))
        assert rows[key]["n_chars"] == len(text)
        assert rows[key]["near_edited"] == pytest.approx(likeness(own, new)) and rows[key]["near_next"] == pytest.approx(likeness(own, then))
    assert fingerprint_with_edits(spark, no_docs, "doc_id", "text").count() == 0


def test_personal_data_matches_the_plain_patterns(spark):
    # made-up addresses and numbers, among them the usual test number for cards
    rng = random.Random(1)
    texts = ["a@b.c_x@c.d", "1.2.3.4.5.6.7.8 001.2.3.4 256.1.1.1", "4111 1111 1111 1111 4111-1111-1111-1111", "5 4111111111111111", "é😀 a.b@c.de 1.1.1.1", "1" * 50_000, "a@b" + ".c" * 20_000, None, ""]
    texts += ["".join(rng.choices("4111 1-.+@a()", k=rng.randint(5, 80))) for _ in range(2000)]
    df = spark.createDataFrame(list(enumerate(texts)), "i long, text string").withColumn("found", find_personal_data(F.col("text")))
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def right(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")), "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    for row in df.collect():
        expected = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, texts[row["i"]] or "") if right(k, m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in row["found"] if s["kind"] in patterns] == expected
    made_up = spark.createDataFrame([("my ssn is 123-45-6789, not 123-45-6789x; GB82 WEST 1234 5698 7654 32",), (None,)], "t string")
    assert [r[0] for r in made_up.select(redact(F.col("t"), find_personal_data(F.col("t")))).collect()] == ["my ssn is [SSN], not [SSN]x; [IBAN]", None]


def test_context_counts_on_both_sides(spark):
    # made-up numbers
    texts = ["123-45-6789 is my SSN", "SSN: 123-45-6789", "123-45-6789 is a part", "123-45-6789" + " " * 40 + "ssn", "123-45-6789 (tax id), 123-45-6780"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [[s["start"] for s in r[0]] for r in df.select(find_personal_data(F.col("t"))).collect()] == [[0], [5], [], [], [0, 22]]


def test_account_numbers_end_where_their_country_ends_them(spark):
    # sample numbers from the public description of the format, beside made-up words
    numbers = ["BE68 5390 0754 7034", "AT611904300234573201", "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    texts = [f"{before}{number}{after}" for number in numbers for before in ("", "to AB12 3456 7890 ") for after in ("", " BIC GKCCBEBB", " GKCC BE BB", " SWIFT", ", BIC", f" {numbers[0]}")]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, found in df.select("t", find_personal_data(F.col("t"))).collect():
        expected = sorted({(m.start(), m.end()) for n in numbers for m in re.finditer(n, text)})
        assert [(s["start"], s["end"]) for s in found if s["kind"] == "iban"] == expected, text


def test_number_patterns_look_for_a_digit_first(spark):
    assert all(k.pattern.startswith("[0-9]") for k in KINDS if k.name in ("ip", "card", "ssn"))
    # made-up numbers
    rng = random.Random(2)
    texts = ["ssn " + "".join(rng.choice(["123-12-1234", "12", "1", "-", " ", "a"]) for _ in range(4)) for _ in range(1000)]
    for text, found in spark.createDataFrame([(t,) for t in texts], "t string").select("t", find_personal_data(F.col("t"))).collect():
        expected = [m.span() for m in re.finditer(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", text)]
        assert [(s["start"], s["end"]) for s in found if s["kind"] == "ssn"] == expected, text


def test_texts_without_personal_data_are_not_split(spark, monkeypatch):
    # made-up texts with the signs and digits of personal data, but none of it
    df = spark.createDataFrame([("at 5 - 3 @ 2. No + here, 1.2.3 and AB12",), ("",), (None,)], "t string")
    monkeypatch.setattr(F, "split", lambda *args: F.raise_error(F.lit("split")).cast("array<string>"))
    assert [r[0] for r in df.select(find_personal_data(F.col("t"))).collect()] == [[], [], []]


def test_benchmark_hits_match_a_scan_of_all_windows(spark, docs, no_docs):
    texts = [r["text"] for r in docs.collect()]
    items = [(1, texts[0]), (2, "ember willow"), (3, None), (4, "..."), (5, " ".join((texts[1] + " of and the river").split()[:12])), (1, "quiet")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    for row in benchmark_hits(spark, docs, "doc_id", "text", benchmark, "item_id", "text").collect():
        words, hit, found = split(texts[row["key"]]), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))
    assert benchmark_hits(spark, no_docs, "doc_id", "text", benchmark, "item_id", "text").count() == 0
    assert benchmark_hits(spark, docs, "doc_id", "text", benchmark.where("false"), "item_id", "text").where("n_hit > 0").count() == 0


def test_edited_benchmark_passages_are_near_hits(spark):
    # made-up words, each once in the item
    item = [f"w{i}" for i in range(40)]
    every = lambda n, edit: [w for i, word in enumerate(item) for w in (edit(word) if i % n == n - 1 else [word])]
    filler = ["and"] * 500
    near = [item, every(8, lambda w: [w, "new"]), every(8, lambda w: []), every(5, lambda w: ["other"]), filler + every(9, lambda w: ["and"]) + filler]
    far = [item[::-1], item[:20], every(2, lambda w: ["other"]), [w for word in item for w in (word, *["and"] * 9)], item[20:] + item[:20]]
    texts = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(near + far)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "w90 w91 w92")], "item_id long, text string")
    rows = sorted(benchmark_hits(spark, texts, "doc_id", "text", benchmark, "item_id", "text").collect(), key=lambda r: r["key"])
    assert [(r["n_near"], r["near_items"]) for r in rows] == [(1, ["7"])] * len(near) + [(0, [])] * len(far)
    assert [r["n_hit"] for r in rows[:5]] == [40, 0, 0, 0, 0]


def test_classifiers_on_held_out_rows(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.where("doc_id % 2 = 0"), "text", "lang", "doc_id")
    told = predict_languages(docs.where("doc_id % 2 = 1"), model, "text")
    assert told.where("lang = lang_pred").count() >= 0.95 * told.where("lang is not null").count()
    empty = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert [tuple(r) for r in predict_languages(empty, model, "text").select("lang_pred", "score").collect()] == [("und", 0.0)] * 3
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    fitted = fit_quality(docs, labels.where("doc_id % 2 = 0"), "doc_id", "text", "n_chars", "quality")
    scored = score_quality(docs, fitted, "text", "n_chars").join(labels.where("doc_id % 2 = 1"), "doc_id").select("score", "quality").toPandas()
    good, bad = (scored[scored["quality"] == q]["score"].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() >= 0.8
    assert 0 <= score_quality(empty.withColumn("n_chars", F.lit(None).cast("long")), fitted, "text", "n_chars").first()["score"] <= 1


def _plain_redaction(text, spans):
    out, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def test_many_matches_in_one_text_take_linear_time(spark):
    # made-up addresses
    rng = random.Random(5)
    texts = [" ".join(f"{rng.choice(['é', 'ip', 'x'])} 10.{i % 200}.{i % 7}.{i % 250} a{i}@b.cd +1 555 {i:07d}" for i in range(n)) for n in (1, 100, 129, 300, 30_000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("found", find_personal_data(F.col("t")))
    began = time.monotonic()
    for text, found, new in df.select("t", "found", redact(F.col("t"), F.col("found"))).collect():
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in found] == [(s["kind"], s["value"]) for s in found]
        assert len(found) == 3 * text.count("@") and new == _plain_redaction(text, found)
    assert time.monotonic() - began < 120  # 90,000 matches; copying all earlier ones for each takes many minutes


def test_long_benchmark_items(spark):
    rng = random.Random(6)
    item = [f"w{rng.randint(0, 3000)}" for _ in range(20_000)]
    edited = [w if rng.random() < 0.9 else "other" for w in item]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited)), (3, " ".join(item[:9000])), (4, " ".join(rng.sample(item, 9000)))], "doc_id long, text string")
    rows = benchmark_hits(spark, docs, "doc_id", "text", spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"), "item_id", "text").collect()
    hits = {r["key"]: (r["n_hit"], r["n_near"]) for r in rows}
    assert hits[1] == (20_000, 1) and hits[2][1] == 1 and hits[3] == (9000, 0) and hits[4] == (0, 0)


def test_packing_comes_close_to_full_sequences():
    rng = np.random.default_rng(5)
    cuts = np.sort(np.stack([rng.choice(np.arange(1, 2048), 2, replace=False) for _ in range(1000)]), axis=1)
    exact = np.concatenate([cuts[:, 0], cuts[:, 1] - cuts[:, 0], 2048 - cuts[:, 1]])  # these fill 1,000 sequences
    bins = evolve(exact, None, 2048, seed=1, generations=5)
    assert np.bincount(bins, weights=exact).max() <= 2048 and len(np.unique(bins)) <= 1010
    large = rng.integers(780, 1000, 300)
    middle = rng.integers(520, (2048 - large) // 2)
    hard = np.concatenate([large, middle, 2048 - large - middle])  # three to a sequence, none to spare
    plain = best_fit(hard, np.arange(900), [], 2048)
    assert len(np.unique(evolve(hard, None, 2048, seed=1))) < len(np.unique(plain))
