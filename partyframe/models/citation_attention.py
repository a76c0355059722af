"""A topic classifier over a citation graph whose attention is trained with it.

With words w of a paper and the parameters V (words x topics), l and r (a number
for each word) and b:

    e_ij = LeakyReLU(sum of l over i's words + sum of r over j's words)      for citations i -> j and i -> i
    a_ij = softmax_j(e_ij)
    topics of i = softmax(b + sum_j a_ij (sum of V over j's words))

The citations of a paper are brought together once. Then each epoch is one pass without
an exchange, and only sums as large as the vocabulary reach the driver. Papers that cite
very many others are never held by one task: for these each epoch sums up the softmax of
every paper and joins that to the citations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partyframe.models.networks import Params, adam_step, softmax_rows
from partyframe.operators import graph_attention as ga

LEAKY_SLOPE = 0.2


def init_attention(vocabulary: int, topics: int, seed: int) -> Params:
    rng = np.random.default_rng(seed)
    return {"V": 0.01 * rng.normal(size=(vocabulary, topics)), "l": np.zeros(vocabulary), "r": np.zeros(vocabulary), "b": np.zeros(topics)}


def citation_rows(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(src, dst, label, word_ids): a row for each citation with the cited paper's words, and one for each paper with its own, ``dst`` null, and its label."""
    cited = edges.filter("src != dst").select("src", "dst").distinct()
    return ga.neighbour_words(nodes.select("node_id", "word_ids", "label"), nodes, "word_ids", cited)


@dataclass
class Citations:
    """Citation rows with those of a paper side by side (``near``), and those of papers that cite very many, with ``src_words`` (``hubs``)."""

    near: DataFrame
    hubs: DataFrame | None


def bring_together(rows: DataFrame) -> Citations:
    busy = rows.groupBy("src").count().filter(F.col("count") > ga.HUB_NEIGHBOURS).select("src").persist(StorageLevel.MEMORY_AND_DISK)
    hubs = None
    if not busy.isEmpty():
        wide = rows.join(F.broadcast(busy), "src", "left_semi")
        own = wide.filter("dst IS NULL").select("src", "label", F.col("word_ids").alias("src_words"))
        hubs = wide.select("src", F.coalesce("dst", "src").alias("dst"), F.col("word_ids").alias("dst_words")).join(own, "src")
        rows = rows.join(F.broadcast(busy), "src", "left_anti")
    return Citations(rows.repartition("src").sortWithinPartitions("src"), hubs)


@dataclass
class Attention:
    """Whole papers' attention: per row its source's number, ``z`` (before LeakyReLU), topics ``p`` and share; per paper ``mixed`` topics."""

    own: np.ndarray
    first: np.ndarray
    source: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    z: np.ndarray
    p: np.ndarray
    share: np.ndarray
    mixed: np.ndarray


def _attend(rows: pa.Table, params: Params) -> Attention:
    words, counts = ga.flat_words(rows["word_ids"])
    sums = ga.sum_words(np.column_stack([params["l"], params["r"], params["V"]]), words, counts)
    src, own = rows["src"].to_numpy(), np.flatnonzero(rows["dst"].is_null().to_numpy())
    source = np.searchsorted(src[own], src)
    first = np.searchsorted(source, np.arange(len(own)))
    z, p = sums[own, 0][source] + sums[:, 1], sums[:, 2:]
    e = np.where(z >= 0, z, LEAKY_SLOPE * z)
    share = np.exp(e - np.maximum.reduceat(e, first)[source])
    share /= np.add.reduceat(share, first)[source]
    return Attention(own, first, source, words, counts, z, p, share, np.add.reduceat(share[:, None] * p, first))


def _word_sums(words: pd.Series, values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over the words of each row."""
    ends = np.cumsum(words.map(len).to_numpy(np.int64))
    sums = np.zeros((int(ends[-1]) + 1, *values.shape[1:]))
    np.cumsum(values[np.concatenate(words.to_list()).astype(np.int64)], axis=0, out=sums[1:])
    return sums[ends] - sums[np.r_[0, ends[:-1]]]


def _spread(words: pd.Series, values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """The sum over rows of ``values`` at each of the row's words."""
    out = np.zeros_like(like)
    np.add.at(out, np.concatenate(words.to_list()).astype(np.int64), np.repeat(values, words.map(len), axis=0))
    return out


def attended(rows: DataFrame, params: Params) -> DataFrame:
    """``rows`` with ``z`` (the attention term before LeakyReLU) and, for their ``src``, ``top``, ``total`` and ``mixed``.

    ``top`` is the largest exponent, ``total`` the sum of exponentials relative to it, and ``mixed`` the attention-weighted topics.
    """
    held = rows.sparkSession.sparkContext.broadcast(params)
    topics = len(params["b"])

    def terms(batches):
        p = held.value
        for b in batches:
            if len(b):
                z = _word_sums(b["src_words"], p["l"]) + _word_sums(b["dst_words"], p["r"])
                yield b.assign(z=z, e=np.where(z >= 0, z, LEAKY_SLOPE * z), p=list(_word_sums(b["dst_words"], p["V"])))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    scored = rows.mapInPandas(terms, f"{fields}, z double, e double, p array<double>")
    tops = scored.groupBy("src").agg(F.max("e").alias("top"))
    weight = F.exp(F.col("e") - F.col("top"))
    sums = scored.join(tops, "src").groupBy("src", "top").agg(F.sum(weight).alias("total"), *[F.sum(weight * F.col("p")[k]).alias(f"m{k}") for k in range(topics)])
    return scored.join(sums.select("src", "top", "total", F.array(*[F.col(f"m{k}") / F.col("total") for k in range(topics)]).alias("mixed")), "src")


def _near_sums(near: DataFrame, params: Params) -> DataFrame:
    """Per partition the number of papers, their log loss and its gradients, summed up."""
    held = near.sparkSession.sparkContext.broadcast(params)

    def back(batches):
        p = held.value
        size, topics = p["V"].shape
        sums = {k: np.zeros_like(v) for k, v in p.items()}
        papers = loss = 0.0
        for rows in ga.whole_sources(batches):
            a = _attend(rows, p)
            label = rows["label"].to_numpy()[a.own].astype(np.int64)
            out = softmax_rows(a.mixed + p["b"])
            papers += len(label)
            loss -= np.log(np.maximum(out[np.arange(len(label)), label], 1e-300)).sum()
            g = out - np.eye(topics)[label]
            z = a.share * (g[a.source] * (a.p - a.mixed[a.source])).sum(axis=1) * np.where(a.z >= 0, 1.0, LEAKY_SLOPE)
            row = np.repeat(np.arange(len(a.counts)), a.counts)
            sums["b"] += g.sum(axis=0)
            for k in range(topics):
                sums["V"][:, k] += np.bincount(a.words, (a.share * g[a.source, k])[row], size)
            sums["r"] += np.bincount(a.words, z[row], size)
            of_source = np.zeros(len(a.counts))
            of_source[a.own] = np.add.reduceat(z, a.first)
            sums["l"] += np.bincount(a.words, of_source[row], size)
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([[papers, loss], *[v.ravel() for v in sums.values()]]).tobytes()]})

    return near.mapInArrow(back, "sums binary")


def _hub_sums(hubs: DataFrame, params: Params) -> DataFrame:
    """What ``_near_sums`` gives, for papers whose citations lie in many partitions."""
    topics = len(params["b"])
    b = params["b"]

    def back(batches):
        sums = {k: np.zeros_like(v) for k, v in params.items()}
        papers = loss = 0.0
        for part in batches:
            if not len(part):
                continue
            mixed, p, label = np.stack(part["mixed"]), np.stack(part["p"]), part["label"].to_numpy(np.int64)
            out = softmax_rows(mixed + b)
            own = (part["src"] == part["dst"]).to_numpy()  # each paper once
            loss -= np.log(np.maximum(out[own, label[own]], 1e-300)).sum()
            papers += own.sum()
            g = out - np.eye(topics)[label]
            weight = np.exp(part["e"].to_numpy() - part["top"].to_numpy()) / part["total"].to_numpy()
            z = weight * (g * (p - mixed)).sum(axis=1) * np.where(part["z"] >= 0, 1.0, LEAKY_SLOPE)
            sums["b"] += g[own].sum(axis=0)
            sums["V"] += _spread(part["dst_words"], weight[:, None] * g, sums["V"])
            sums["r"] += _spread(part["dst_words"], z, sums["r"])
            sums["l"] += _spread(part["src_words"], z, sums["l"])
        yield pd.DataFrame({"sums": [np.concatenate([[papers, loss], *[v.ravel() for v in sums.values()]]).tobytes()]})

    return attended(hubs, params).mapInPandas(back, "sums binary")


def attention_gradients(rows: DataFrame | Citations, params: Params) -> tuple[float, Params]:
    """The mean log loss of the papers in ``src``, and its gradients."""
    cited = rows if isinstance(rows, Citations) else bring_together(rows)
    parts = _near_sums(cited.near, params)
    if cited.hubs is not None:
        parts = parts.union(_hub_sums(cited.hubs, params))
    total = parts.rdd.map(lambda r: np.frombuffer(bytes(r["sums"]))).treeReduce(np.add, depth=2)
    grads, at = {}, 2
    for k, v in params.items():
        grads[k] = total[at : at + v.size].reshape(v.shape) / max(total[0], 1.0)
        at += v.size
    return total[1] / max(total[0], 1.0), grads


def fit_attention(rows: DataFrame, params: Params, epochs: int = 30, rate: float = 0.05, l2: float = 1e-3) -> tuple[Params, list[float]]:
    """Parameters after full passes of Adam over the labelled papers in ``rows``, and the loss before each."""
    cited = bring_together(rows)
    kept = [part.persist(StorageLevel.MEMORY_AND_DISK) for part in (cited.near, cited.hubs) if part is not None]
    state, losses = dict(params), []
    for _ in range(epochs):
        weights = {k: state[k] for k in params}
        loss, grads = attention_gradients(cited, weights)
        losses.append(loss)
        adam_step(state, {k: g + l2 * weights[k] for k, g in grads.items()}, rate)
    for part in kept:
        part.unpersist()
    return {k: state[k] for k in params}, losses


def attention_shares(rows: DataFrame, params: Params) -> DataFrame:
    """(src, dst, attention): the shares of a paper's citations and of itself, which add up to 1."""
    cited = bring_together(rows)
    held = rows.sparkSession.sparkContext.broadcast(params)

    def run(batches):
        for part in ga.whole_sources(batches):
            dst = part["dst"].combine_chunks().fill_null(0).to_numpy(zero_copy_only=False)
            src = part["src"].to_numpy()
            yield pa.RecordBatch.from_pydict({"src": src, "dst": np.where(part["dst"].is_null().to_numpy(), src, dst), "attention": _attend(part, held.value).share})

    shares = cited.near.mapInArrow(run, "src long, dst long, attention double")
    if cited.hubs is None:
        return shares
    return shares.union(attended(cited.hubs, params).select("src", "dst", (F.exp(F.col("e") - F.col("top")) / F.col("total")).alias("attention")))


def predicted_topics(rows: DataFrame, params: Params) -> DataFrame:
    """(node_id, pred): the likeliest topic of every paper in ``src``."""
    cited = bring_together(rows)
    held = rows.sparkSession.sparkContext.broadcast(params)

    def run(batches):
        for part in ga.whole_sources(batches):
            a = _attend(part, held.value)
            yield pa.RecordBatch.from_pydict({"node_id": part["src"].to_numpy()[a.own], "pred": (a.mixed + held.value["b"]).argmax(axis=1).astype(np.int32)})

    pred = cited.near.mapInArrow(run, "node_id long, pred int")
    if cited.hubs is None:
        return pred
    scores = F.array(*[F.col("mixed")[k] + float(b) for k, b in enumerate(params["b"])])
    return pred.union(attended(cited.hubs, params).filter("src = dst").select("src", (F.array_position(scores, F.array_max(scores)) - 1).cast("int")))
