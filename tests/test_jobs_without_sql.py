"""Jobs whose answer SQL cannot state directly, checked against brute-force NumPy versions and round trips."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from partyframe.plans import clinic_jobs, lab_jobs, model_jobs, privacy_jobs


def _images(spark, sf_dir):
    pdf = spark.read.parquet(f"{sf_dir}/digit_images.parquet").dropDuplicates(["image_id"]).toPandas()
    return {r.image_id: np.frombuffer(bytes(r.pixels), dtype=np.uint8).astype(float) for r in pdf.itertuples() if len(r.pixels) == 784}


def test_logistic_gd_matches_full_batch_numpy(spark, sf_dir):
    got = [r["loss"] for r in model_jobs.logistic_gd(spark, sf_dir).orderBy("epoch").collect()]
    pdf = lab_jobs.complete_panels(spark, sf_dir).toPandas()
    x = pdf[[f"f{i:02d}" for i in range(1, 31)]].to_numpy(dtype=float)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    y = pdf["label"].to_numpy(dtype=float)
    w, b, want = np.zeros(30), 0.0, []
    for _ in range(10):
        p = 1 / (1 + np.exp(-(x @ w + b)))
        want.append(-np.mean(np.log(p * y + (1 - p) * (1 - y))))
        w, b = w - 0.01 * x.T @ (p - y) / len(y), b - 0.01 * np.mean(p - y)
    assert got == pytest.approx(want, rel=1e-9)
    assert got[0] == pytest.approx(math.log(2))


def test_argmax_label_first_on_ties(spark, sf_dir):
    got = {r["exam_id"]: (r["top"], r["name"]) for r in clinic_jobs.argmax_label(spark, sf_dir).collect()}
    pdf = spark.read.parquet(f"{sf_dir}/skin_exams.parquet").dropDuplicates(["exam_id"]).toPandas()
    cols = [f"f{i:02d}" for i in range(1, 34)]
    for r in pdf.itertuples(index=False):
        vals = [getattr(r, c) for c in cols]
        present = [v for v in vals if v is not None and not pd.isna(v)]
        if not present:
            assert got[r.exam_id] == (None, None)
            continue
        top = next(i for i, v in enumerate(vals) if v is not None and not pd.isna(v) and v == max(present))
        assert got[r.exam_id] == (top, cols[top])


def test_row_id_and_ranges(spark, sf_dir):
    ids = sorted(r[0] for r in spark.read.parquet(f"{sf_dir}/lab_panels.parquet").select("sample_id").distinct().collect())
    got = {r["sample_id"]: r["row_no"] for r in lab_jobs.row_id(spark, sf_dir).collect()}
    assert got == {s: i + 1 for i, s in enumerate(ids)}
    parties = {r["sample_id"]: r["party"] for r in lab_jobs.split_rows_by_range(spark, sf_dir).collect()}
    assert all(parties[s] == ("alice" if i < 200 else "bob" if i < 400 else "carol") for i, s in enumerate(ids))


def test_randomized_response_keeps_labels_at_the_planned_rate(spark, data_root):
    out = privacy_jobs.label_randomized_response(spark, f"{data_root}/sf0.01")
    kept = out.agg(F.avg((F.col("y") == F.col("y_noisy")).cast("double")), F.count(F.lit(1))).first()
    p = math.e / (math.e + 1)
    assert abs(kept[0] - p) < 4 * math.sqrt(p * (1 - p) / kept[1])


def test_embedding_noise_clips_then_adds_noise(spark, sf_dir):
    out = privacy_jobs.gaussian_embedding_noise(spark, sf_dir).toPandas()
    noisy = np.array([np.asarray(v) for v in out["noisy"]])
    panels = lab_jobs.complete_panels(spark, sf_dir).toPandas().set_index("sample_id").loc[out["sample_id"]]
    x = panels[[f"f{i:02d}" for i in range(1, 31)]].to_numpy(dtype=float)
    clipped = x * np.minimum(1.0, 1.0 / np.linalg.norm(x, axis=1, keepdims=True))
    noise = noisy - clipped
    # the clipped vector plus zero-mean noise with deviation 0.5 (multiplier 0.5 times clip norm 1)
    assert abs(noise.mean()) < 0.05
    assert noise.std() == pytest.approx(0.5, rel=0.1)


def test_quantile_bins_within_the_sketch_error(spark, sf_dir):
    from partyframe.plans import client_jobs
    from partyframe.plans.clients import read_aligned

    splits = {}
    for r in client_jobs.quantile_bins(spark, sf_dir).collect():
        splits.setdefault(r["feature"], {})[r["k"]] = r["split"]
    aligned = read_aligned(spark, sf_dir).toPandas()
    for feature, by_k in splits.items():
        values = np.sort(aligned[feature].dropna().to_numpy(dtype=float))
        ks = sorted(by_k)
        assert [by_k[k] for k in ks] == sorted(by_k[k] for k in ks)
        for k in ks:
            split = by_k[k]
            assert split in set(values)
            share = np.searchsorted(values, split, side="right") / len(values)
            exact = values[max(0, int(np.ceil(k / 4 * len(values))) - 1)]
            assert abs(share - k / 4) <= 0.01 or split == exact


def _chi2(a, b):
    table = np.array([a, b], dtype=float)
    total = table.sum()
    if total == 0:
        return 0.0
    expected = table.sum(axis=1, keepdims=True) * table.sum(axis=0, keepdims=True) / total
    mask = expected > 0
    return float((((table - expected) ** 2)[mask] / expected[mask]).sum())


def test_chimerge_bins_match_a_direct_merge(spark, sf_dir):
    from partyframe.functions.hashing import seeded_uniform
    from partyframe.plans import client_jobs
    from partyframe.plans.clients import read_aligned

    got = sorted((r["bin_no"], r["lo"], r["hi"], r["rows"], r["positives"]) for r in client_jobs.chimerge_bins(spark, sf_dir).collect())
    train = read_aligned(spark, sf_dir).filter(seeded_uniform("uid") < 0.8).select("duration", "y").toPandas()
    values = np.sort(train["duration"].dropna().to_numpy(dtype=float))
    n = len(values)
    cuts = sorted({values[int(np.ceil(k / 100 * n)) - 1] for k in range(1, 100)})
    edges = [-np.inf, *cuts, np.inf]
    bins = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        inside = train[(train["duration"] > lo) & (train["duration"] <= hi)]
        bins.append([lo, hi, int(inside["y"].sum()), int(len(inside) - inside["y"].sum())])
    while len(bins) > 4:
        scores = [_chi2(bins[i][2:], bins[i + 1][2:]) for i in range(len(bins) - 1)]
        i = int(np.argmin(scores))
        bins[i] = [bins[i][0], bins[i + 1][1], bins[i][2] + bins[i + 1][2], bins[i][3] + bins[i + 1][3]]
        del bins[i + 1]
    want = [
        (k + 1, None if np.isinf(lo) else lo, None if np.isinf(hi) else hi, pos + neg, pos)
        for k, (lo, hi, pos, neg) in enumerate(bins)
    ]
    assert got == want


def test_woe_substitute_uses_the_training_bins(spark, sf_dir):
    from partyframe.functions.hashing import seeded_uniform
    from partyframe.plans import client_jobs
    from partyframe.plans.clients import read_aligned

    bins = sorted((r["bin_no"], r["lo"], r["hi"], r["rows"], r["positives"]) for r in client_jobs.chimerge_bins(spark, sf_dir).collect())
    pos = sum(b[4] for b in bins)
    neg = sum(b[3] - b[4] for b in bins)
    woe = {b[0]: math.log(((b[4] or 0.5) / pos) / (((b[3] - b[4]) or 0.5) / neg)) for b in bins}
    aligned = read_aligned(spark, sf_dir).select("uid", "duration").toPandas()
    got = {r["uid"]: (r["bin_no"], r["duration_woe"]) for r in client_jobs.woe_substitute(spark, sf_dir).collect()}
    assert len(got) == len(aligned)
    for uid, d in zip(aligned["uid"], aligned["duration"]):
        no = next(b[0] for b in bins if (b[1] is None or d > b[1]) and (b[2] is None or d <= b[2]))
        assert got[uid][0] == no
        assert got[uid][1] == pytest.approx(woe[no])


def test_vif_is_the_diagonal_of_the_inverse_correlation(spark, sf_dir):
    from partyframe.plans import client_jobs
    from partyframe.plans.clients import read_aligned

    cols = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
    rows = read_aligned(spark, sf_dir).select(*cols).toPandas().dropna().to_numpy(dtype=float)
    keep = [i for i in range(len(cols)) if rows[:, i].std() > 0]
    inv = np.linalg.inv(np.corrcoef(rows[:, keep], rowvar=False))
    want = {cols[i]: inv[j, j] for j, i in enumerate(keep)}
    got = {r["column"]: r["vif"] for r in client_jobs.vif(spark, sf_dir).collect()}
    for c in cols:
        if c in want:
            assert got[c] == pytest.approx(want[c], rel=1e-6)
            assert got[c] >= 1.0 - 1e-9
        else:
            assert got[c] is None


def test_coefficient_pvalues_match_numpy_newton(spark, sf_dir):
    from partyframe.functions.hashing import seeded_uniform
    from partyframe.plans import risk_jobs
    from partyframe.plans.clients import read_aligned

    cols = ["age", "balance", "duration", "campaign", "pdays", "previous"]
    pdf = read_aligned(spark, sf_dir).filter(seeded_uniform("uid") >= 0.8).select(*cols, "y").toPandas().dropna()
    x = pdf[cols].to_numpy(dtype=float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    x = np.column_stack([np.ones(len(x)), x])
    y = pdf["y"].to_numpy(dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        fisher = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(fisher, x.T @ (p - y))
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))))
    got = {r["term"]: r for r in risk_jobs.coefficient_pvalues(spark, sf_dir).collect()}
    for name, b, s in zip(["intercept", *cols], beta, se):
        assert got[name]["coef"] == pytest.approx(b, rel=1e-5, abs=1e-8)
        assert got[name]["se"] == pytest.approx(s, rel=1e-5)
        assert got[name]["p_value"] == pytest.approx(math.erfc(abs(b / s) / math.sqrt(2)), rel=1e-4, abs=1e-12)


def test_generated_id_sets_have_the_planned_overlaps(spark, sf_dir):
    from partyframe.plans import id_jobs

    pdf = id_jobs.generate_id_sets(spark, sf_dir).toPandas()
    ids = spark.read.parquet(f"{sf_dir}/party_ids.parquet").toPandas()
    len1 = ids[ids["party"] == "alice"]["id"].nunique()
    len3 = ids[ids["party"] == "carol"]["id"].nunique()
    sets = {k: set(g["id"]) for k, g in pdf.groupby("set_no")}
    assert len(pdf) == len(pdf.drop_duplicates())
    assert (len(sets[1]), len(sets[2]), len(sets[3])) == (len1, len1, len3)
    assert len(sets[1] & sets[2]) == len1 // 2 and len(sets[1] & sets[3]) == len3 // 2
    assert not ((sets[2] - sets[1]) & sets[3])
    assert pdf["id"].between(10**17, 10**18 - 1).all()


def test_training_history_matches_numpy_on_the_split(spark, sf_dir):
    from partyframe.functions.hashing import seeded_uniform

    got = [(r["train_loss"], r["val_loss"], r["val_accuracy"]) for r in model_jobs.training_history(spark, sf_dir).orderBy("epoch").collect()]
    pdf = lab_jobs.complete_panels(spark, sf_dir).withColumn("u", seeded_uniform("sample_id")).toPandas()
    x = pdf[[f"f{i:02d}" for i in range(1, 31)]].to_numpy(dtype=float)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    y = pdf["label"].to_numpy(dtype=float)
    tr, va = pdf["u"].to_numpy() < 0.8, pdf["u"].to_numpy() >= 0.8
    w, b = np.zeros(30), 0.0
    for epoch in range(10):
        p = 1 / (1 + np.exp(-(x @ w + b)))
        loss = -np.log(p * y + (1 - p) * (1 - y))
        want = (loss[tr].mean(), loss[va].mean(), np.mean((p[va] > 0.5) == (y[va] == 1)))
        assert got[epoch] == pytest.approx(want, rel=1e-9)
        w, b = w - 0.01 * x[tr].T @ (p[tr] - y[tr]) / tr.sum(), b - 0.01 * np.mean(p[tr] - y[tr])


def test_party_functions_see_aligned_rows(spark, sf_dir):
    pdf = lab_jobs.distinct_panels(spark, sf_dir).toPandas().set_index("sample_id")
    cols = [f"f{i:02d}" for i in range(1, 31)]
    norms = {r["sample_id"]: r["norm"] for r in lab_jobs.map_party(spark, sf_dir).collect()}
    margins = {r["sample_id"]: (r["margin"], r["label"]) for r in lab_jobs.apply_joint(spark, sf_dir).collect()}
    weights = np.linspace(-1.0, 1.0, 30)
    assert set(norms) == set(margins) == set(pdf.index)
    for sid, row in pdf.iterrows():
        x = row[cols].to_numpy(dtype=float)
        assert norms[sid] == pytest.approx(np.sqrt(np.nansum(x[:15] ** 2)))
        assert margins[sid][0] == pytest.approx(np.nansum(x * weights))
        assert margins[sid][1] == row["label"]


def test_batched_search_equals_the_column_search(spark, sf_dir):
    from partyframe.plans import citation_jobs

    batched = {r["node_id"]: r["position"] for r in citation_jobs.map_batches(spark, sf_dir).collect()}
    direct = {r["node_id"]: r["position"] for r in citation_jobs.array_search(spark, sf_dir).collect()}
    assert batched == direct
