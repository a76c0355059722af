"""Licence notices and texts in files, by a positional index of rare words, with SQL functions alone.

The index has, for each known passage, its rarest words over the whole corpus and
where they stand. A file's words are looked up there. Where enough of them stand as
far apart as in a passage, all its words are compared, and its mandatory ones must be there.

The index grows with the passages, never with the files, so it travels in the plan
and no file leaves its partition.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partyframe.llm.decontamination import split_words


@dataclass(frozen=True)
class Passage:
    """Words that mark a licence. Those in brackets are mandatory; of all, ``share`` must stand in their places."""

    label: str
    text: str
    share: float = 0.8

    @property
    def words(self) -> list[str]:
        return re.findall(r"[a-z0-9]+", self.text)

    @property
    def mandatory(self) -> list[int]:
        marks, inside, places = re.findall(r"[a-z0-9]+|[\[\]]", self.text), False, []
        for mark in marks:
            inside = inside if mark not in "[]" else mark == "["
            places += [inside] if mark not in "[]" else []
        return [i for i, must in enumerate(places) if must]


#: Short notices, of which every place is reported.
NOTICES = (Passage("cc-by", "[cc by]"), Passage("gpl", "[general public license]"), Passage("reserved", "[all rights reserved]"))
#: Names and opening sentences by which common licences are known.
KNOWN = (
    Passage("apache-2.0", "[apache license] version [2 0]"),
    Passage("apache-2.0", "[apache 2 0 license]"),
    Passage("mit", "[mit license]"),
    Passage("mit", "[permission is hereby granted] free of charge to any person obtaining a copy of this [software] and associated documentation files"),
    Passage("bsd", "[redistribution and use] in source and binary forms with or without modification are [permitted] provided that the following conditions are met"),
    Passage("bsd", "[bsd license]"),
    Passage("isc", "[permission to use copy modify and] or [distribute] this software for any purpose with or without fee is hereby granted"),
    Passage("mpl-2.0", "subject to the terms of the [mozilla public license]"),
    Passage("lgpl", "[lesser general public license]"),
    Passage("agpl", "[affero general public license]"),
    Passage("gpl", "[free software] you can [redistribute] it and or modify it under the terms of the gnu"),
    Passage("unlicense", "[free and unencumbered software] released into the [public domain]"),
    Passage("cc-by-nc", "[cc by nc]"),
    Passage("cc-by-sa", "[cc by sa]"),
    Passage("cc-by-nd", "[cc by nd]"),
    Passage("cc-by", "[creative commons attribution]"),
    Passage("cc0", "[cc0]"),
)
#: So many rare words of a passage are looked up, and so many of them must stand at their distance.
ANCHORS, MET = 3, 2


def _rarity(words: DataFrame, terms: list[str]) -> dict[str, float]:
    """The inverse document frequency of each term over all rows; only one small row for each term reaches the driver."""
    held = words.select(F.explode(F.array_intersect("words", F.lit(terms))).alias("term")).groupBy("term").count()
    rows, counts = words.count(), {r["term"]: r["count"] for r in held.collect()}
    return {t: math.log((1 + rows) / (1 + counts.get(t, 0))) for t in terms}


def scan_licenses(docs: DataFrame, text: str, notices: tuple[Passage, ...] = NOTICES, known: tuple[Passage, ...] = KNOWN) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: an array of (label, notice, start, share, evidence), one for each place of a passage.

    ``start`` counts words from 0, ``share`` is the part of the passage's words that stand
    in their places, and ``evidence`` adds up how rare these are. A null text has no words. Columns of these
    names are replaced; all others pass through.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "licenses")]
    split = F.array_remove(split_words(F.col(text)), "")
    passages = [*notices, *known]
    rarity = _rarity(docs.select(split.alias("words")), sorted({w for p in passages for w in p.words}))

    entries: dict[str, list[Column]] = {}
    listed = []
    for number, p in enumerate(passages):
        rarest = sorted(range(len(p.words)), key=lambda i: (-rarity[p.words[i]], i))[:ANCHORS]
        for rank, at in enumerate(rarest):
            entries.setdefault(p.words[at], []).append(F.struct(F.lit(number).alias("passage"), F.lit(at).alias("at"), F.lit(rank).alias("rank")))
        listed.append(F.struct(
            F.lit(p.label).alias("label"), F.lit(number < len(notices)).alias("notice"), F.lit(p.words).alias("words"), F.lit([rarity[w] for w in p.words]).alias("rarity"),
            F.lit(p.mandatory or [0]).alias("mandatory"), F.lit(rarest).alias("rarest"), F.lit(min(MET, len(rarest))).alias("met"), F.lit(p.share).alias("least"),
        ))
    index = F.create_map(*[c for word, found in entries.items() for c in (F.lit(word), F.array(*found))])
    known_passages = F.array(*listed)

    def places(words: Column) -> Column:
        """Where the words of the index stand; most files have none, which one quick look tells."""
        at = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(*entries), i)))
        return F.when(F.arrays_overlap(words, F.lit(list(entries))), at).otherwise(F.array().cast("array<int>"))

    def compared(words: Column, i: Column) -> Column:
        """The passages that have the word at ``i`` among their rarest, laid over the file there."""

        def lay(entry: Column) -> Column:
            p, start = F.get(known_passages, entry["passage"]), i - entry["at"]
            there = lambda j: F.coalesce(F.get(words, start + j) == F.get(p["words"], j), F.lit(False))
            rarest = F.transform(p["rarest"], there)
            same = F.transform(p["words"], lambda w, j: there(j))
            evidence = F.aggregate(F.zip_with(same, p["rarity"], lambda s, r: F.when(s, r).otherwise(0.0)), F.lit(0.0), lambda a, b: a + b)
            share = F.size(F.array_remove(same, False)) / F.size(same)
            first = F.array_position(rarest, True) == entry["rank"] + 1  # the same place is met once for each rare word
            right = first & (F.size(F.array_remove(rarest, False)) >= p["met"]) & F.forall(p["mandatory"], there) & (share >= p["least"])
            return F.when(right, F.struct(p["label"].alias("label"), p["notice"].alias("notice"), start.alias("start"), share.alias("share"), evidence.alias("evidence")))

        return F.array_compact(F.transform(F.element_at(index, F.get(words, i)), lay))

    words = docs.select(*kept, split.alias("_words"))
    found = words.withColumn("_places", places(F.col("_words")))
    licenses = F.flatten(F.transform("_places", lambda i: compared(F.col("_words"), i)))
    return found.select(*kept, F.size("_words").cast("long").alias("n_words"), licenses.alias("licenses"))
