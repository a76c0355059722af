"""Source differences, collocations and licence scans against brute force, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from partyframe.llm import collocations as mining
from partyframe.llm.batches import blank_chunks
from partyframe.llm.collocations import collocations
from partyframe.llm.divergence import source_divergence
from partyframe.llm.licenses import KNOWN, scan_licenses

SCHEMA = "doc_id long, text string, lang string, source string, n int, term string, words string"
LOWER = {c: c + 32 for c in range(65, 91)}


def _rows(seed, words, stops, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice(stops) for _ in range(rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", "é", None]), 1, "x", "y"))
    rows += [(n, None, "en", "a", 1, "x", "y"), (n + 1, "", "xx", "alone", 1, "x", "y"), (n + 2, "12 !", "en", "empty", 1, "x", "y"), *rows[:5]]
    return rows


def _differences(rows, least):
    """Part, item, value and rank of every group, by plain loops over all terms."""
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for (lang, source), counts in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        whole = sum((c for (l, _), c in groups.items() if l == lang), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        p, q = shares(counts), shares(whole)
        pairs = [(sum(abs(p[t] - x) for t, x in shares(c).items()), s) for (l, s), c in groups.items() if l == lang and s != source]
        terms = [(p[t] - q[t], t) for t in kept if counts[t] and p[t] > q[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda v: (-v[0], v[1].encode()))
            out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found) if part == "pair" or i < 50}
    return out


@pytest.mark.parametrize("block", [64, 1])
def test_sources_differ_as_counted_by_hand(spark, monkeypatch, block):
    monkeypatch.setattr("partyframe.llm.divergence.GROUP_BLOCK", block)
    monkeypatch.setattr("partyframe.llm.divergence.TERM_BLOCK", 5 * block)
    rows = _rows(1, ["River", "stone", "é", "Éa", "x1y", "cloud", "Maple", *(f"w{chr(97 + i)}" for i in range(26))], [" ", "_", ". "])
    docs = spark.createDataFrame(rows, SCHEMA)
    got = source_divergence(spark, docs, "text", "lang", "source", least_docs=20)
    assert Counter(map(tuple, got.collect())) == Counter(_differences(rows, 20))
    assert source_divergence(spark, docs.where("false"), "text", "lang", "source").count() == 0


def _collocations(rows, support, within, top):
    """The same phrases by one count of all of them."""
    counts, words_of = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        ranked = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < support or any(100 * n >= within * a for p, n in f.items() if len(p) == 3 > len(phrase) and n >= support and phrase in (p[:2], p[1:])):
                continue
            score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, words_of[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])}
    return out


@pytest.mark.parametrize("chunk", [4 << 20, 40])
def test_collocations_equal_a_full_count(spark, monkeypatch, chunk):
    monkeypatch.setattr(mining, "blank_chunks", lambda data, limit: blank_chunks(data, chunk))  # small parts cut texts between the words of phrases
    rows = _rows(2, ["River", "stone", "é", "x-1", "cloud a", "maple", "the", "of"], [" ", " ", "\t ", ". ", "\n"])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = collocations(spark, docs, "text", "lang", support=10, top=40)
    assert Counter(map(tuple, got.collect())) == Counter(_collocations(rows, 10, 50, 40))
    assert collocations(spark, docs.where("false"), "text", "lang").count() == 0


def test_licenses_are_found_at_all_their_places(spark):
    rng = random.Random(3)
    words = "cc by CC general public license all rights reserved nc the 4".split()
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", ". "]) for _ in range(rng.randint(0, 200))) for _ in range(200)]
    texts += [None, "", "cc", "by cc", "éall rights reserved", "all rights reserved " * 5000]
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and {} documentation files"
    texts += [mit.format("associated"), mit.format("linked"), mit.format("associated").replace("hereby", "not"), "Licensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, n_words string, words string")
    got = {r["doc_id"]: r for r in scan_licenses(docs, "text").collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        base = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
        places = {(label, at) for label, phrase in base.items() for at in range(len(found)) if found[at : at + len(phrase)] == phrase}
        notices = [(l["label"], l["start"]) for l in got[i]["licenses"] if l["notice"]]
        assert got[i]["n_words"] == len(found) and len(notices) == len(places) and set(notices) == places
    labels = [{l["label"] for l in got[len(texts) - k]["licenses"]} for k in (4, 3, 2, 1)]
    assert labels == [{"mit"}, {"mit"}, set(), {"apache-2.0"}]
    assert got[len(texts) - 3]["licenses"][0]["share"] < 1
    assert scan_licenses(docs.where("false"), "text").count() == 0


def test_every_known_passage_finds_itself(spark):
    docs = spark.createDataFrame([(p.label, "so " + " ".join(p.words)) for p in KNOWN], "label string, text string")
    assert all(r["label"] in [l["label"] for l in r["licenses"]] for r in scan_licenses(docs, "text").collect())
