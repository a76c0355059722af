"""Model-training jobs over the lab panel, clinic exams, digit images and the citation graph.

Every fit keeps the rows on the executors: each optimisation step is one
distributed aggregate (or one pass of per-partition gradients averaged in a
tree reduce), and only parameter-sized results come back to the driver.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partyframe.functions.hashing import seeded_uniform
from partyframe.models import networks as nets
from partyframe.functions.vectors import argmax
from partyframe.models.boosting import BoostedTrees, BoostParams, fit_boosted_trees
from partyframe.models.linear import LinearModel, gradient_descent
from partyframe.models.local_sgd import fit_by_averaging, matrix, shard_rows
from partyframe.operators import features as fe
from partyframe.operators import graph_attention as ga
from partyframe.sources.graph import clean_edges
from partyframe.sources.party_readers import read_mixed
from partyframe.plans.clients import SPLIT_SEED, TRAIN_SHARE, read_aligned
from partyframe.operators.ordering import global_positions
from partyframe.plans.image_jobs import complete_images
from partyframe.plans.lab_jobs import complete_panels, mixed_blocks
from partyframe.sources.tables import EXAM_FINDINGS, LAB_FEATURES, read_table

GD_EPOCHS = 10
GD_RATE = 0.01


def _row_max_normalised(panels: DataFrame) -> DataFrame:
    """Features divided by the row's largest absolute value, with the label and the seeded split value u."""
    largest = F.greatest(*[F.abs(F.col(c).cast("double")) for c in LAB_FEATURES])
    return panels.select(
        "sample_id",
        *[F.try_divide(F.col(c).cast("double"), largest).alias(c) for c in LAB_FEATURES],
        F.col("label").cast("double").alias("label"),
        seeded_uniform("sample_id", SPLIT_SEED).alias("u"),
    )


def logistic_gd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-batch logistic descent from zero on row-max normalised panels; the loss before each of 10 updates."""
    rows = _row_max_normalised(complete_panels(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    _, history = gradient_descent(rows, LAB_FEATURES, "label", GD_EPOCHS, GD_RATE)
    rows.unpersist()
    return spark.createDataFrame([(h["epoch"], h["loss"]) for h in history], "epoch int, loss double")


def training_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same descent on training samples only, with validation loss and accuracy before each update."""
    rows = _row_max_normalised(complete_panels(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.filter(F.col("u") < F.lit(TRAIN_SHARE))
    val = rows.filter(F.col("u") >= F.lit(TRAIN_SHARE))
    _, history = gradient_descent(train, LAB_FEATURES, "label", GD_EPOCHS, GD_RATE, history_on={"val": val})
    rows.unpersist()
    return spark.createDataFrame(
        [(h["epoch"], h["loss"], h["val_loss"], h["val_accuracy"]) for h in history],
        "epoch int, train_loss double, val_loss double, val_accuracy double",
    )


# ---- shared helpers for the network fits ---------------------------------------------------------

NET_SEED = 1234


def score_partitions(df: DataFrame, keep: list[str], params: dict, scorer, schema: str) -> DataFrame:
    """Apply ``scorer(params, pandas rows) -> pandas DataFrame`` to every Arrow batch with the parameters broadcast."""
    blob = spark_broadcast(df, params)

    def run(batches):
        p = blob.value
        for b in batches:
            if len(b):
                yield scorer(p, b)

    return df.select(*keep).mapInPandas(run, schema)


def spark_broadcast(df: DataFrame, params: dict):
    return df.sparkSession.sparkContext.broadcast(params)


def _batches(n: int, size: int):
    for start in range(0, n, size):
        yield slice(start, min(n, start + size))


# ---- dense ReLU network on the lab panel --------------------------------------------------------

MLP_WIDTHS = [30, 15, 8, 1]
MLP_RATE = 0.01
MLP_BATCH = 10
MLP_EPOCHS = 10


def _split_panels(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Complete distinct panels standardised on training samples; (train, test, feature columns)."""
    panels = complete_panels(spark, base_dir).withColumn("u", seeded_uniform("sample_id", SPLIT_SEED))
    train = panels.filter(F.col("u") < F.lit(TRAIN_SHARE))
    scaler = fe.fit_standard(train, LAB_FEATURES)
    scaled = panels.select("sample_id", "u", F.col("label").cast("double").alias("label"),
                           *[F.coalesce(scaler.column(c), F.lit(0.0)).alias(c) for c in LAB_FEATURES])
    return scaled.filter(F.col("u") < F.lit(TRAIN_SHARE)), scaled.filter(F.col("u") >= F.lit(TRAIN_SHARE)), LAB_FEATURES


def _mlp_epoch(params, rows, epoch):
    x = matrix(rows, LAB_FEATURES)
    y = rows["label"].to_numpy(dtype=np.float64)
    for sl in _batches(len(rows), MLP_BATCH):
        out, cache = nets.dense_forward(params, "mlp.", x[sl])
        grad_out = (out[:, 0] - y[sl])[:, None] / (sl.stop - sl.start)
        grads: dict = {}
        nets.dense_backward(params, "mlp.", cache, grad_out, grads)
        nets.sgd_step(params, grads, MLP_RATE)
    return params


def mlp_fit(spark: SparkSession, base_dir: str, shards: int | None = None) -> DataFrame:
    """Dense ReLU network 30-15-8-1 with half squared error, plain SGD in batches of 10; test samples' scores."""
    train, test, _ = _split_panels(spark, base_dir)
    sharded = shard_rows(train, "sample_id", shards=shards)
    params = nets.init_dense(np.random.default_rng(NET_SEED), MLP_WIDTHS, "mlp.")
    params = fit_by_averaging(sharded, params, _mlp_epoch, MLP_EPOCHS)
    sharded.unpersist()

    def scorer(p, rows):
        out, _ = nets.dense_forward(p, "mlp.", matrix(rows, LAB_FEATURES))
        return pd.DataFrame({"sample_id": rows["sample_id"], "score": out[:, 0]})

    return score_partitions(test, ["sample_id", *LAB_FEATURES], params, scorer, "sample_id long, score double")


# ---- logistic regression over the mixed (row blocks x column parties) lab panel -----------------

MIXED_EPOCHS = 3
MIXED_BATCH = 64
MIXED_RATE = 0.1


def _logistic_epoch(params, rows, epoch):
    x = matrix(rows, LAB_FEATURES)
    y = rows["label"].to_numpy(dtype=np.float64)
    for sl in _batches(len(rows), MIXED_BATCH):
        p = nets.sigmoid(x[sl] @ params["w"] + params["b"][0])
        r = (p - y[sl]) / (sl.stop - sl.start)
        params["w"] = params["w"] - MIXED_RATE * (x[sl].T @ r)
        params["b"] = params["b"] - MIXED_RATE * np.array([r.sum()])
    return params


def mixed_frame_logistic(spark: SparkSession, base_dir: str, shards: int | None = None) -> DataFrame:
    """Logistic SGD on the lab panel held as 3 row blocks x 3 column parties; block models averaged by rows each epoch.

    The blocks are assembled into one keyed table (one join per block), each
    block trains locally on its own rows, and the block models are averaged
    weighted by row count. Test samples get score and pred = score > 0.5.
    """
    panels = complete_panels(spark, base_dir)
    table = read_mixed(mixed_blocks(spark, base_dir, panels), "sample_id").withColumn("u", seeded_uniform("sample_id", SPLIT_SEED))
    train = table.filter(F.col("u") < F.lit(TRAIN_SHARE))
    scaler = fe.fit_standard(train, LAB_FEATURES)
    scaled = table.select("sample_id", "block", "u", F.col("label").cast("double").alias("label"),
                          *[F.coalesce(scaler.column(c), F.lit(0.0)).alias(c) for c in LAB_FEATURES])
    sharded = shard_rows(scaled.filter(F.col("u") < F.lit(TRAIN_SHARE)), "sample_id", group="block", shards=shards)
    params = {"w": np.zeros(len(LAB_FEATURES)), "b": np.zeros(1)}
    params = fit_by_averaging(sharded, params, _logistic_epoch, MIXED_EPOCHS)
    sharded.unpersist()
    model = LinearModel(dict(zip(LAB_FEATURES, params["w"].tolist())), float(params["b"][0]))
    test = scaled.filter(F.col("u") >= F.lit(TRAIN_SHARE))
    scored = test.select("sample_id", model.score().alias("score"))
    return scored.select("sample_id", "score", (F.col("score") > 0.5).cast("int").alias("pred"))


# ---- softmax boosted trees on clinic exams ------------------------------------------------------

EXAM_BOOST = BoostParams(
    rounds=6, max_depth=4, eta=0.3, reg_lambda=0.1, alpha=0.0, gamma=0.0, min_child_weight=1.0, max_bin=10, num_class=6
)


EXAM_FEATURES = [*EXAM_FINDINGS, "age"]
EARLY_STOP_ROUNDS = 4
EARLY_STOP_PATIENCE = 2


def _filled_exams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct exams with missing features as 0, the class from 0 and the seeded split value u; cached."""
    exams = read_table(spark, base_dir, "skin_exams").dropDuplicates(["exam_id"])
    return exams.select(
        "exam_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in EXAM_FEATURES],
        (F.col("diagnosis") - 1).cast("int").alias("cls"),
        seeded_uniform("exam_id", SPLIT_SEED).alias("u"),
    ).persist(StorageLevel.MEMORY_AND_DISK)


def boost_early_stopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error and log loss of the exam trees after each round, on training and held-out exams.

    Training stops after two rounds in a row that do not lower the held-out error;
    ``kept`` marks the round whose trees make the model.
    """
    filled = _filled_exams(spark, base_dir)
    train = F.col("u") < F.lit(TRAIN_SHARE)
    rounds: list[dict] = []

    def keep_going(model: BoostedTrees) -> bool:
        scored = model.scored(filled.withColumn("train", train), ["train", "cls"], out="p")
        wrong = (argmax(F.col("p")) != F.col("cls")).cast("double")
        loss = -F.log(F.greatest(F.get("p", F.col("cls")), F.lit(1e-15)))
        rounds.append({r["train"]: (r["merror"], r["mlogloss"]) for r in scored.groupBy("train").agg(F.avg(wrong).alias("merror"), F.avg(loss).alias("mlogloss")).collect()})
        return len(rounds) - 1 - best() < EARLY_STOP_PATIENCE

    def best() -> int:
        """The first round with the lowest held-out error."""
        return min(range(len(rounds)), key=lambda i: rounds[i].get(False, (math.inf, None))[0])

    fit_boosted_trees(filled.filter(train), EXAM_FEATURES, "cls", replace(EXAM_BOOST, rounds=EARLY_STOP_ROUNDS), keep_going=keep_going)
    filled.unpersist()
    none = (None, None)
    rows = [(i + 1, r.get(True, none)[0], r.get(False, none)[0], r.get(True, none)[1], r.get(False, none)[1], i == best()) for i, r in enumerate(rounds)]
    return spark.createDataFrame(rows, "round int, train_merror double, test_merror double, train_mlogloss double, test_mlogloss double, kept boolean")


def boost_multiclass(spark: SparkSession, base_dir: str) -> DataFrame:
    """Softmax boosted trees (6 rounds, depth 4, 10 bins) over both clinics' exams; test exams' predicted diagnosis."""
    filled = _filled_exams(spark, base_dir)
    train = filled.filter(F.col("u") < F.lit(TRAIN_SHARE))
    model = fit_boosted_trees(train, EXAM_FEATURES, "cls", EXAM_BOOST)
    probs = model.scored(filled.filter(F.col("u") >= F.lit(TRAIN_SHARE)), ["exam_id"], out="p")
    filled.unpersist()
    return probs.select("exam_id", (argmax(F.col("p")) + 1).cast("int").alias("pred"))


# ---- split network over the two bank parties ------------------------------------------------------

ALICE_COLUMNS = ["age", "job", "marital", "education", "credit_default", "balance", "housing", "loan"]
BOB_COLUMNS = ["contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome"]
CLIENT_CATEGORIES = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome"]
TOWER_WIDTHS = [100, 64]
HEAD_WIDTHS = [64, 1]
SPLIT_NET_RATE = 0.001
SPLIT_NET_BATCH = 128
SPLIT_NET_EPOCHS = 10
TOWERS = ["alice.", "bob."]


def _split_net_epoch(params, rows, epoch):
    parts = [matrix(rows, ALICE_COLUMNS), matrix(rows, BOB_COLUMNS)]
    y = rows["y"].to_numpy(dtype=np.float64)
    for sl in _batches(len(rows), SPLIT_NET_BATCH):
        logit, cache = nets.towers_forward(params, [p[sl] for p in parts], TOWERS)
        grad = (nets.sigmoid(logit) - y[sl]) / (sl.stop - sl.start)
        grads = nets.towers_backward(params, TOWERS, cache, grad)
        nets.adam_step(params, grads, SPLIT_NET_RATE)
    return params


def split_network_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """uid, u, label y and both parties' features of the aligned clients.

    Categories are label-encoded and every column min-max scaled, with levels and
    ranges fitted on training clients; a missing value becomes the training minimum.
    """
    aligned = read_aligned(spark, base_dir).withColumn("u", seeded_uniform("uid", SPLIT_SEED))
    train = aligned.filter(F.col("u") < F.lit(TRAIN_SHARE))
    coded = fe.encode_labels(aligned, fe.label_codes(train, CLIENT_CATEGORIES), {c: c for c in CLIENT_CATEGORIES})
    columns = [*ALICE_COLUMNS, *BOB_COLUMNS]
    scaler = fe.fit_minmax(coded.filter(F.col("u") < F.lit(TRAIN_SHARE)), columns)
    return coded.select("uid", "u", F.col("y").cast("double").alias("y"),
                        *[F.coalesce(scaler.column(c), F.lit(0.0)).alias(c) for c in columns])


def init_split_network() -> nets.Params:
    """A tower for each party (dense 100, 64) and a head of dense 64 and one output."""
    rng = np.random.default_rng(NET_SEED)
    return {
        **nets.init_dense(rng, [len(ALICE_COLUMNS), *TOWER_WIDTHS], "alice."),
        **nets.init_dense(rng, [len(BOB_COLUMNS), *TOWER_WIDTHS], "bob."),
        **nets.init_dense(rng, [2 * TOWER_WIDTHS[-1], *HEAD_WIDTHS], "head."),
    }


def split_network_fit(spark: SparkSession, base_dir: str, shards: int | None = None) -> DataFrame:
    """Train the two-party network on training clients; test clients' probabilities.

    Alice's tower reads her profile columns, Bob's his contact columns. Adam on
    binary cross-entropy in batches of 128 for 10 epochs.
    """
    scaled = split_network_clients(spark, base_dir)
    sharded = shard_rows(scaled.filter(F.col("u") < F.lit(TRAIN_SHARE)), "uid", shards=shards)
    params = fit_by_averaging(sharded, init_split_network(), _split_net_epoch, SPLIT_NET_EPOCHS)
    sharded.unpersist()
    weights = {k: v for k, v in params.items() if not k.startswith("opt.")}

    def scorer(p, rows):
        logit, _ = nets.towers_forward(p, [matrix(rows, ALICE_COLUMNS), matrix(rows, BOB_COLUMNS)], TOWERS)
        return pd.DataFrame({"uid": rows["uid"], "prob": nets.sigmoid(logit)})

    test = scaled.filter(F.col("u") >= F.lit(TRAIN_SHARE))
    return score_partitions(test, ["uid", *ALICE_COLUMNS, *BOB_COLUMNS], weights, scorer, "uid long, prob double")


# ---- convolutional digit classifier trained by federated averaging --------------------------------

DIGIT_SIDE = 28
CONV_FILTERS = 3
CONV_KERNEL = 3
CONV_POOL = 3
DIGIT_CLASSES = 10
DIGIT_RATE = 0.01
DIGIT_BATCH = 32
DIGIT_SCORED = 256
DIGIT_EPOCHS = 20
DIGIT_TRAIN_TENTHS = 7
POOLED = ((DIGIT_SIDE - CONV_KERNEL + 1) // CONV_POOL) ** 2 * CONV_FILTERS


def digit_pixels(rows: pd.DataFrame) -> np.ndarray:
    flat = np.frombuffer(b"".join(bytes(p) for p in rows["pixels"]), dtype=np.uint8)
    return flat.reshape(len(rows), DIGIT_SIDE, DIGIT_SIDE).astype(np.float64) / 255.0


def _digit_epoch(params, rows, epoch):
    y = rows["label"].to_numpy(dtype=np.int64)
    for sl in _batches(len(rows), DIGIT_BATCH):
        probs, cache = nets.conv_forward(params, digit_pixels(rows.iloc[sl]), CONV_KERNEL, CONV_POOL)
        grad = probs.copy()
        grad[np.arange(len(grad)), y[sl]] -= 1.0
        grads = nets.conv_backward(params, cache, grad / len(grad), CONV_POOL)
        nets.adam_step(params, grads, DIGIT_RATE)
    return params


def labelled_digit_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct complete labelled images with ``split``: per party, the first 70% by image_id train."""
    images = complete_images(spark, base_dir).filter(F.col("label").isNotNull()).select("image_id", "party", "pixels", "label")
    sizes = {r["party"]: r["count"] for r in images.groupBy("party").count().collect()}
    positioned = global_positions(images, ["image_id"], partition_by=["party"])
    cutoff = F.element_at(F.create_map(*[x for p, n in sizes.items() for x in (F.lit(p), F.lit(DIGIT_TRAIN_TENTHS * n // 10))]), F.col("party"))
    return positioned.withColumn("split", F.when(F.col("position") < cutoff, "train").otherwise("test")).drop("position")


def fit_digit_classifier(spark: SparkSession, base_dir: str, shards: int | None = None) -> tuple[dict, DataFrame]:
    """Train the classifier locally per party; after every local epoch average weights by training rows."""
    labelled = labelled_digit_split(spark, base_dir)
    sharded = shard_rows(labelled.filter(F.col("split") == "train"), "image_id", group="party", shards=shards)
    params = nets.init_conv(np.random.default_rng(NET_SEED), CONV_FILTERS, CONV_KERNEL, POOLED, DIGIT_CLASSES)
    params = fit_by_averaging(sharded, params, _digit_epoch, DIGIT_EPOCHS)
    sharded.unpersist()
    return {k: v for k, v in params.items() if not k.startswith("opt.")}, labelled


def _digit_scores(p, rows):
    # A few images at a time: the network holds many numbers for each pixel.
    probs = np.concatenate([nets.conv_forward(p, digit_pixels(rows.iloc[sl]), CONV_KERNEL, CONV_POOL)[0] for sl in _batches(len(rows), DIGIT_SCORED)])
    return pd.DataFrame({"image_id": rows["image_id"], "scores": list(probs), "pred": probs.argmax(axis=1).astype("int32")})


def federated_average_fit(spark: SparkSession, base_dir: str, shards: int | None = None) -> DataFrame:
    """Each party's test images (the last 30% by image_id) with the averaged model's predicted digit."""
    params, labelled = fit_digit_classifier(spark, base_dir, shards)
    test = labelled.filter(F.col("split") == "test")
    scored = score_partitions(test, ["image_id", "pixels"], params, _digit_scores, "image_id long, scores array<double>, pred int")
    return scored.select("image_id", "pred")


def image_classifier_scoring(spark: SparkSession, base_dir: str, shards: int | None = None) -> DataFrame:
    """Every distinct complete image scored in Arrow batches: ten class probabilities and the top class."""
    params, _ = fit_digit_classifier(spark, base_dir, shards)
    images = complete_images(spark, base_dir)
    return score_partitions(images, ["image_id", "pixels"], params, _digit_scores, "image_id long, scores array<double>, pred int")


# ---- graph attention over the citation graph ----------------------------------------------------

VOCAB_SIZE = 1433
PARTY_VOCAB = {"alice": range(0, 716), "bob": range(716, VOCAB_SIZE)}
ATTENTION_HEADS = 4
ATTENTION_WIDTH = 8
GRAPH_SEED = 1234


def graph_attention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each paper's 4-head attention-weighted sum of its cited papers' projected word features (itself included).

    Edges are the distinct citations between known papers, self-loops
    removed and one self-loop per paper added, so a paper citing nothing
    attends to itself. ``attended`` holds the heads one after another.
    """
    nodes = read_table(spark, base_dir, "paper_nodes")
    edges = clean_edges(nodes, read_table(spark, base_dir, "paper_citations"), symmetric=False)
    weights = ga.attention_weights(range(VOCAB_SIZE), ATTENTION_HEADS, ATTENTION_WIDTH, GRAPH_SEED)
    loops = nodes.select(F.col("node_id").alias("src"), F.col("node_id").alias("dst"))
    attended = ga.attend_words(nodes, "word_ids", edges.unionByName(loops), [weights], ATTENTION_HEADS, ATTENTION_WIDTH)
    return ga.project_sums(attended, weights, ATTENTION_HEADS, ATTENTION_WIDTH)
