"""Churn model: brute-force checks of the distributed helpers and the fitted models."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillstar.operators.ranking import global_rank, ntile_from_rank
from tillstar.plans import churn_model, jobs


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "label int, score double")
    assert churn_model.roc_auc(df).first().auc == pytest.approx(0.875)


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 30))) for _ in range(400)]
    got = churn_model.roc_auc(spark.createDataFrame(rows, "label int, score double")).first()
    assert got.auc == pytest.approx(brute_auc([r[0] for r in rows], [r[1] for r in rows]), abs=1e-12)
    assert got.positives + got.negatives == 400


def test_auc_empty_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.3)], "label int, score double")
    assert churn_model.roc_auc(df).first().auc is None


def test_global_rank_equals_window(spark):
    rng = random.Random(5)
    # a skewed value held by a third of the rows, to cross bucket boundaries
    rows = [(i, rng.choice([0, 1]), 7.0 if i % 3 == 0 else float(rng.randint(0, 50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g int, v double")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = global_rank(df, order, partition_cols=["g"], rank_col="r", total_col="n", buckets=7)
    got = got.withColumn("q", ntile_from_rank("r", "n", 4))
    w = Window.partitionBy("g").orderBy(*order)
    exp = df.withColumn("r", F.row_number().over(w)).withColumn("q", F.ntile(4).over(w))
    a = {(r.id, r.r, r.q) for r in got.collect()}
    b = {(r.id, r.r, r.q) for r in exp.collect()}
    assert a == b


def test_ntile_formula_small_counts(spark):
    for n in range(1, 41):
        df = spark.range(n).withColumn("t", F.lit(n))
        got = [r.q for r in df.select(ntile_from_rank(F.col("id") + 1, F.col("t"), 4).alias("q")).orderBy("id").collect()]
        exp = [r.q for r in df.select(F.ntile(4).over(Window.orderBy("id")).alias("q")).orderBy("id").collect()]
        assert got == exp, n


def test_split_keeps_class_shares(spark, sf001):
    s = jobs.stratified_split_job(spark, sf001)
    for r in s.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r.t / r.n - 0.2) <= 1 / (2 * r.n) + 1e-12


def test_baseline_rate_within_bound(spark, sf001):
    train, test = jobs._split(spark, sf001)
    p = train.agg(F.avg("label")).first()[0]
    b = jobs.baseline_classifier_job(spark, sf001).collect()
    n = len(b)
    share = sum(r.prediction for r in b) / n
    assert abs(share - p) <= 3 * math.sqrt(p * (1 - p) / n)
    assert all(r.score == float(r.prediction) for r in b)


def _exact_logistic(x, y, w, c=1.0, iters=50):
    """Newton's method on C * sum w logloss + |b|^2 / 2, intercept unpenalised."""
    X = np.hstack([np.ones((x.shape[0], 1)), x])
    beta = np.zeros(X.shape[1])
    reg = np.eye(X.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = c * X.T @ (w * (p - y)) + reg @ beta
        hess = c * (X * (w * p * (1 - p))[:, None]).T @ X + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_exact_minimiser(spark, sf001):
    train, _ = jobs._split(spark, sf001)
    train = churn_model.with_class_weights(train)
    stats = {r.feature: (r.mean, r.std) for r in churn_model.standardize_fit(train).collect()}
    rows = train.collect()
    x = np.array([[(r[f] - stats[f][0]) / stats[f][1] for f in churn_model.FEATURES] for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    w = np.array([r.weight for r in rows])
    exact = _exact_logistic(x, y, w)
    got = [r.coefficient for r in jobs.train_logistic_job(spark, sf001).orderBy("position").collect()]
    for g, e in zip(got, exact):
        assert abs(g - e) <= max(1e-4, 1e-3 * abs(e))


def test_training_has_no_more_tasks_than_its_rows_need(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(churn_model.Pipeline, "fit", lambda self, df: seen.append(df.rdd.getNumPartitions()) or self)
    train = spark.range(100).repartition(60)
    churn_model.fit_forest(train)
    churn_model.fit_logistic(train, [{"position": 0, "feature": f, "mean": 0.0, "std": 1.0} for f in churn_model.FEATURES], 100)
    assert seen == [churn_model.TRAINING_TASKS] * 2


def test_model_save_reload_and_scores(spark, sf001, scratch):
    feats = jobs.churn_features_job(spark, sf001)
    trained = churn_model.train_churn_model(feats, scratch)
    meta = churn_model.load_metadata(spark, scratch)
    assert meta["model_type"] in ("logistic_regression", "random_forest")
    assert set(meta["all_aucs"]) == {"baseline", "logistic_regression", "random_forest"}
    assert meta["auc"] >= 0.5 and meta["auc"] >= meta["all_aucs"]["logistic_regression"]
    assert "days_since_last_purchase" in meta["excluded_features"]
    reloaded = churn_model.load_model(scratch)
    a = {r.customer_id: r.churn_score for r in churn_model.score_churn(trained.model, feats).collect()}
    b = churn_model.score_churn(reloaded, feats).collect()
    assert all(a[r.customer_id] == r.churn_score for r in b)
    for r in b:
        assert 0 <= r.churn_score <= 1
        assert r.is_predicted_churned == (r.churn_score >= 0.5) or abs(r.churn_score - 0.5) < 1e-4
    cands = trained.candidates.collect()
    assert sum(1 for r in cands if r.is_winner) == 1
    assert not [r for r in cands if r.model == "baseline"][0].is_winner


def test_importances_sum_to_one(spark, sf001):
    rows = jobs.feature_importances_job(spark, sf001).collect()
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9
    assert sorted(r.position for r in rows) == [1, 2, 3, 4, 5]
    assert all(r.importance >= 0 for r in rows)


def test_rule_churn_score_examples(spark):
    from tillstar.plans.views import rule_churn_score
    import datetime as dt
    # made-up sales: (customer, sale id, date, net) giving the (recency, count, spend) examples
    as_of = dt.date(2025, 10, 31)
    rows = []
    for cust, r, f, m in ((1, 60, 4, 250), (2, 200, 1, 0), (3, 30, 10, 975)):
        for k in range(f):
            rows.append((cust * 100 + k, cust, as_of - dt.timedelta(days=r), m / f, False))
    fact = spark.createDataFrame(rows, "sale_id long, customer_id long, sale_date date, net_amount double, is_return boolean") \
        .withColumn("net_amount", F.col("net_amount").cast("decimal(10,2)"))
    cust = spark.createDataFrame([(1, True), (2, False), (3, True)], "customer_id long, loyalty_member boolean")
    got = {r.customer_id: r.churn_score for r in rule_churn_score(fact, cust, as_of).collect()}
    assert got[1] == 54 and got[3] == 1
    # one sale of 0 spend at 200 days: a = 100, b = 45, c = 100 -> 0.5*100 + 0.3*45 + 0.2*100 = 83.5 -> 84
    assert got[2] == 84


def test_future_labels_count_the_next_quarter_only(spark):
    """Made-up customers: back in time, back a day late, only a return, churned already, never back."""
    sales = spark.createDataFrame([(1, "2025-07-31", False), (2, "2025-08-01", False), (3, "2025-05-01", True), (4, "2025-05-01", False), (5, "2025-04-30", False)], "customer_id long, d string, is_return boolean")
    sales = sales.selectExpr("customer_id", "cast(d as date) as sale_date", "is_return")
    numbers = ["1.0D as spend_prev_90d", "0.0D as return_rate", "1.0D as avg_days_between_purchases", "2L as purchase_count", "true as loyalty_member"]
    features = spark.range(1, 6).selectExpr("id as customer_id", *numbers, "id = 4 as is_churned")
    frame = churn_model.future_frame(features, sales, "2025-04-30")
    assert {r.customer_id: r.label for r in frame.collect()} == {1: 0, 2: 1, 3: 1, 5: 1}


def test_future_model_is_saved_with_its_report(spark, sf001):
    report = {r.class_label: r for r in jobs.future_churn_model_job(spark, sf001).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert report["0"].support + report["1"].support == report["accuracy"].support > 0
    assert report["macro avg"].f1 == pytest.approx((report["0"].f1 + report["1"].f1) / 2)
