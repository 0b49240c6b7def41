"""Churn model: training frame, split, weights, models, evaluation and scoring on Spark ML.

Everything runs as DataFrame jobs and Spark ML estimators; only fitted model
state and one-row metrics reach the driver. The split, the baseline's random
draws and the global AUC are computed without gathering rows into one task.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence
from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import as_date
from tillstar.operators.ranking import global_rank, running_totals
from tillstar.session import stabilize

# Model features, in model order, and the label-leaking columns held out.
FEATURES = ("spend_prev_90d", "return_rate", "avg_days_between_purchases", "purchase_count", "loyalty_member")
LEAKY_FEATURES = ("days_since_last_purchase", "purchases_l30d", "purchases_l60d", "purchases_l90d",
                  "spend_l90d", "spend_trend_ratio")

SEED = 42
TEST_SHARE = 0.2
LEAKAGE_CUTOFF_DAYS = 92
LEAKAGE_HIGH, LEAKAGE_LOW = 0.85, 0.15

# Days ahead in which a customer must buy to count as retained.
FUTURE_DAYS = 92

# Risk tiers on the unrounded churn probability.
HIGH_RISK_FROM, MEDIUM_RISK_FROM, CHURN_FROM = 0.6, 0.3, 0.5

# Model settings: L2 logistic regression with C = 1; forest of 200 trees of
# depth 8 with leaves of at least 10 rows.
LOGISTIC_C = 1.0
LOGISTIC_MAX_ITER = 500
FOREST_TREES, FOREST_DEPTH, FOREST_MIN_LEAF = 200, 8, 10

# Tasks of a training pass: so many, or more for more rows. The forest draws its samples by
# task, so the number does not depend on the cores.
TRAINING_TASKS, ROWS_A_TASK = 16, 100_000


def _zero_if_missing(c: str) -> Column:
    return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(0.0))


def model_inputs(df: DataFrame) -> list[Column]:
    """The five model features as doubles: NULL (or NaN) rates and cadence as 0,
    membership as 1/0."""
    return [
        F.col("spend_prev_90d").cast("double").alias("spend_prev_90d"),
        _zero_if_missing("return_rate").alias("return_rate"),
        _zero_if_missing("avg_days_between_purchases").alias("avg_days_between_purchases"),
        F.col("purchase_count").cast("double").alias("purchase_count"),
        F.when(F.col("loyalty_member"), 1.0).otherwise(0.0).alias("loyalty_member"),
    ]


def prepare_training_frame(features: DataFrame) -> DataFrame:
    """(customer_id, five features, label) from the churn feature mart; leaky columns dropped."""
    return features.select(
        "customer_id", *model_inputs(features), F.when(F.col("is_churned"), 1).otherwise(0).alias("label"),
    )


def seeded_hash(seed: int, key: str, salt: str = "") -> Column:
    """The first 32 bits of ``md5('<seed>:<salt><key>')`` as an integer: the same on any cluster."""
    text = F.concat(F.lit(f"{seed}:{salt}"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def stratified_split(frame: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED, key: str = "customer_id") -> DataFrame:
    """Add ``split``: per label, the first round(share x n) rows by seeded hash are ``test``.

    The per-label order is a distributed global rank, so the split needs no
    single-task sort and reproduces exactly from the seed.
    """
    ranked = global_rank(
        frame.withColumn("_h", seeded_hash(seed, key)), [F.col("_h").asc(), F.col(key).asc()],
        partition_cols=["label"], rank_col="_r", total_col="_n",
    )
    n_test = F.round(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(test_share))), 0)
    return ranked.withColumn("split", F.when(F.col("_r") <= n_test, "test").otherwise("train")).drop("_h", "_r", "_n")


def class_balance(train: DataFrame) -> DataFrame:
    """Rows, share and balanced weight ``n / (2 n_class)`` per label of the training rows."""
    per = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.select(
        "label", "rows", (F.col("rows") / total).alias("share"), (total / (2 * F.col("rows"))).alias("weight"),
    )


def with_class_weights(train: DataFrame) -> DataFrame:
    """Attach each row's balanced class weight (a two-row table, broadcast)."""
    return train.join(F.broadcast(class_balance(train).select("label", "weight")), "label")


def leakage_audit(features: DataFrame, cutoff: int = LEAKAGE_CUTOFF_DAYS) -> DataFrame:
    """Churn rate of customers silent over ``cutoff`` days against the rest; leakage
    when recency alone nearly separates the classes."""
    old = F.col("days_since_last_purchase") > cutoff
    g = features.select(F.when(old, "old").otherwise("recent").alias("cohort"), "is_churned").groupBy("cohort").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("is_churned").cast("double")).alias("churn_rate"),
    )
    cohorts = features.sparkSession.createDataFrame([("old",), ("recent",)], "cohort string")
    g = cohorts.join(g, "cohort", "left").select("cohort", F.coalesce("rows", F.lit(0)).alias("rows"), "churn_rate")
    flags = g.agg(
        F.max(F.when(F.col("cohort") == "old", F.col("churn_rate"))).alias("_old"),
        F.max(F.when(F.col("cohort") == "recent", F.col("churn_rate"))).alias("_recent"),
    )
    leak = F.coalesce((F.col("_old") > LEAKAGE_HIGH) & (F.col("_recent") < LEAKAGE_LOW), F.lit(False))
    return g.withColumn("_k", F.lit(1)).join(F.broadcast(flags.withColumn("_k", F.lit(1))), "_k").select(
        "cohort", "rows", "churn_rate", leak.alias("leakage"))


def standardize_fit(train: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(position, feature, mean, std) over training rows; population std, 0 replaced by 1."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    wide = train.agg(*aggs)
    stack = ", ".join(f"{i + 1}, '{f}', m_{f}, s_{f}" for i, f in enumerate(features))
    long = wide.selectExpr(f"stack({len(features)}, {stack}) AS (position, feature, mean, std)")
    return long.select(
        F.col("position").cast("int"), "feature", F.col("mean").cast("double"),
        F.when(F.col("std") == 0, 1.0).otherwise(F.col("std")).cast("double").alias("std"),
    )


def standardizer(stats_rows) -> SQLTransformer:
    """A pipeline stage adding ``z_<feature>`` = (x - mean) / std with fitted literals,
    so the saved model carries its scaler."""
    parts = ", ".join(f"(`{r['feature']}` - ({r['mean']!r})) / ({r['std']!r}) AS `z_{r['feature']}`" for r in stats_rows)
    return SQLTransformer(statement=f"SELECT *, {parts} FROM __THIS__")


def _assembler(prefix: str = "") -> VectorAssembler:
    return VectorAssembler(inputCols=[f"{prefix}{f}" for f in FEATURES], outputCol="features")


def _without_summary(model: PipelineModel) -> PipelineModel:
    """A copy of a fitted pipeline; model types whose copy drops the training
    summary (which holds the session) then stay serializable inside plans."""
    return model.copy()


def _compact(train: DataFrame) -> DataFrame:
    """``train`` in few partitions.

    Training passes over the rows hundreds of times, and each task of each pass reports to
    the driver, so their number follows the rows and not the shuffles before.
    """
    return train.coalesce(max(TRAINING_TASKS, -(-train.count() // ROWS_A_TASK)))


def fit_logistic(train: DataFrame, stats_rows, n_train: int, c: float = LOGISTIC_C) -> PipelineModel:
    """Balanced L2 logistic regression on standardised features.

    Spark minimises ``(1/W) sum w loss + (lambda/2) |b|^2``; with balanced weights
    ``W = n``, so ``lambda = 1 / (C n)`` gives the ``C``-form objective exactly.
    """
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=1.0 / (c * n_train),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=LOGISTIC_MAX_ITER, tol=1e-12,
    )
    return _without_summary(Pipeline(stages=[standardizer(stats_rows), _assembler("z_"), lr]).fit(_compact(train)))


def fit_forest(train: DataFrame, seed: int = SEED) -> PipelineModel:
    """Balanced random forest: 200 trees, depth 8, leaves of at least 10, sqrt features per split."""
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=FOREST_TREES,
        maxDepth=FOREST_DEPTH, minInstancesPerNode=FOREST_MIN_LEAF, featureSubsetStrategy="sqrt", seed=seed,
    )
    return _without_summary(Pipeline(stages=[_assembler(), rf]).fit(_compact(train)))


def churn_probability(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """``frame`` with ``_p``, the model's probability of churn."""
    return model.transform(frame).withColumn("_p", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction", *[f"z_{f}" for f in FEATURES])


def baseline_scores(train: DataFrame, test: DataFrame, seed: int = SEED) -> DataFrame:
    """Random 0/1 predictions at the training churn rate, from a seeded hash per customer."""
    p = train.agg(F.avg(F.col("label").cast("double")).alias("_p"))
    u = seeded_hash(seed, "customer_id", "baseline:").cast("double") / F.lit(float(2 ** 32))
    j = test.withColumn("_k", F.lit(1)).join(F.broadcast(p.withColumn("_k", F.lit(1))), "_k")
    pred = F.when(u < F.col("_p"), 1).otherwise(0)
    return j.select("customer_id", "label", pred.alias("prediction"), pred.cast("double").alias("score"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve: P(positive scores above negative), ties half.

    Rows are reduced to one per distinct score, then the running count of
    negatives below each score is taken with distributed running totals.
    """
    per = scored.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
    )
    cum = running_totals(per, [F.col("_s").asc()], ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    agg = cum.agg(
        F.sum(F.col("pos").cast("double") * (below.cast("double") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        F.when(pairs > 0, F.col("_u") / pairs).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts and shares of the four (label, prediction) cells; empty cells count 0."""
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    c = scored.groupBy(F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    j = cells.join(c, ["label", "prediction"], "left").select("label", "prediction", F.coalesce("count", F.lit(0)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return j.withColumn("share", F.when(total > 0, F.col("count") / total))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    y, p = F.col(label), F.col(prediction)
    a = scored.agg(
        *[F.count_if((y == k) & (p == k)).alias(f"tp{k}") for k in (0, 1)],
        *[F.count_if(p == k).alias(f"pp{k}") for k in (0, 1)],
        *[F.count_if(y == k).alias(f"s{k}") for k in (0, 1)],
        F.count(F.lit(1)).alias("n"),
    )

    def div(x, d):
        return F.when(d > 0, x.cast("double") / d).otherwise(0.0)

    for k in (0, 1):
        a = a.withColumn(f"pr{k}", div(F.col(f"tp{k}"), F.col(f"pp{k}")))
        a = a.withColumn(f"rc{k}", div(F.col(f"tp{k}"), F.col(f"s{k}")))
        a = a.withColumn(f"f{k}", div(2 * F.col(f"pr{k}") * F.col(f"rc{k}"), F.col(f"pr{k}") + F.col(f"rc{k}")))
    acc = div(F.col("tp0") + F.col("tp1"), F.col("n"))
    w0, w1 = div(F.col("s0"), F.col("n")), div(F.col("s1"), F.col("n"))
    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("class_label"), precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"), f1.cast("double").alias("f1"), support.cast("long").alias("support"),
        )

    none = F.lit(None)
    rows = F.array(
        row("0", F.col("pr0"), F.col("rc0"), F.col("f0"), F.col("s0")),
        row("1", F.col("pr1"), F.col("rc1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, acc, F.col("n")),
        row("macro avg", (F.col("pr0") + F.col("pr1")) / 2, (F.col("rc0") + F.col("rc1")) / 2, (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", F.col("pr0") * w0 + F.col("pr1") * w1, F.col("rc0") * w0 + F.col("rc1") * w1,
            F.col("f0") * w0 + F.col("f1") * w1, F.col("n")),
    )
    return a.select(F.inline(rows)).select("class_label", "precision", "recall", "f1", F.col("support").cast("long"))


def risk_tiers(prob: Column) -> list[Column]:
    """Rounded score, tier and churn flag from an unrounded probability."""
    return [
        F.round(prob, 4).alias("churn_score"),
        F.when(prob >= HIGH_RISK_FROM, "high").when(prob >= MEDIUM_RISK_FROM, "medium").otherwise("low").alias("risk_tier"),
        (prob >= CHURN_FROM).alias("is_predicted_churned"),
    ]


def validate_scoring_rows(requests: DataFrame) -> DataFrame:
    """Required fields check of scoring requests: ``reasons`` lists each missing one."""
    required = ("spend_prev_90d", "purchase_count", "loyalty_member")
    reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in required]))
    return requests.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


# ------------------------------------------------------------------ training

class TrainedChurnModel:
    """A trained winner with its metadata and evaluation frames."""

    def __init__(self, model: PipelineModel, metadata: dict, candidates: DataFrame, forest: PipelineModel):
        self.model = model
        self.metadata = metadata
        self.candidates = candidates
        self.forest = forest


def select_best(aucs: dict[str, float | None]) -> str:
    """Highest AUC among the real models; logistic regression wins ties."""
    lr, rf = aucs.get("logistic_regression"), aucs.get("random_forest")
    if rf is not None and (lr is None or rf > lr):
        return "random_forest"
    return "logistic_regression"


def _train(train: DataFrame, test: DataFrame, path: str | None, seed: int, about: dict) -> TrainedChurnModel:
    """Fit the baseline, logistic regression and forest, pick and save the winner.

    Only the fitted models and a few metrics come back to the driver. With ``path`` the
    winning pipeline (scaler included) is saved to ``<path>/model`` and its metadata,
    which start with ``about``, to ``<path>/metadata``.
    """
    spark = train.sparkSession
    train = with_class_weights(train)
    n_train, n_test = train.count(), test.count()
    stats_rows = [r.asDict() for r in standardize_fit(train).orderBy("position").collect()]
    models = {"logistic_regression": fit_logistic(train, stats_rows, n_train), "random_forest": fit_forest(train, seed)}
    scored = {"baseline": baseline_scores(train, test, seed).select("label", "score")}
    scored |= {name: churn_probability(m, test).select("label", F.col("_p").alias("score")) for name, m in models.items()}
    aucs = {name: roc_auc(df).first().auc for name, df in scored.items()}
    winner = select_best(aucs)
    report = classification_report(scored[winner].withColumn("prediction", (F.col("score") >= CHURN_FROM).cast("int")))
    lifts = {m: None if auc is None or aucs["baseline"] is None else auc - aucs["baseline"] for m, auc in aucs.items()}
    candidates = spark.createDataFrame([(m, aucs[m], m == winner, lifts[m]) for m in aucs], "model string, auc double, is_winner boolean, lift double")
    importances = dict(zip(FEATURES, models["random_forest"].stages[-1].featureImportances.toArray().tolist()))
    metadata = about | {
        "model_type": winner,
        "trained_at": _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(),
        "train_rows": n_train, "test_rows": n_test,
        "auc": aucs[winner], "baseline_auc": aucs["baseline"], "lift": lifts[winner],
        "features": list(FEATURES), "excluded_features": list(LEAKY_FEATURES),
        "thresholds": {"high": HIGH_RISK_FROM, "medium": MEDIUM_RISK_FROM, "churn": CHURN_FROM},
        "all_aucs": aucs,
        "classification_report": [r.asDict() for r in report.collect()],
        "feature_importances": importances if winner == "random_forest" else None,
    }
    if path:
        models[winner].write().overwrite().save(f"{path}/model")
        spark.createDataFrame([(json.dumps(metadata),)], "metadata string").write.mode("overwrite").json(f"{path}/metadata")
    return TrainedChurnModel(models[winner], metadata, candidates, models["random_forest"])


def train_churn_model(features: DataFrame, path: str | None = None, seed: int = SEED,
                      source: str = "churn_features") -> TrainedChurnModel:
    """Train on a seeded 80/20 split of the churn features, whose label is today's churn flag."""
    frame = stabilize(stratified_split(prepare_training_frame(features), TEST_SHARE, seed))
    churn_rate = frame.agg(F.avg(F.col("label").cast("double"))).first()[0]
    train, test = (frame.filter(F.col("split") == part) for part in ("train", "test"))
    return _train(train, test, path, seed, {"source_table": source, "churn_rate": churn_rate, "target": "is_churned"})


def future_frame(features: DataFrame, sales: DataFrame, as_of, days: int = FUTURE_DAYS) -> DataFrame:
    """Customers who are still active at ``as_of``, labelled 1 if they buy nothing in the ``days`` after it."""
    ahead = F.datediff("sale_date", as_date(as_of))
    back = sales.filter(~F.col("is_return") & ahead.between(1, days)).select("customer_id", F.lit(0).alias("label")).distinct()
    active = features.filter(~F.col("is_churned"))
    return active.select("customer_id", *model_inputs(active)).join(back, "customer_id", "left").fillna(1, ["label"])


def train_future_churn_model(snapshots: dict[str, DataFrame], sales: DataFrame, path: str | None = None, seed: int = SEED) -> TrainedChurnModel:
    """Learn who will stay away from an earlier snapshot and prove it on a later one.

    ``snapshots``: churn features by date, the training one first. Labels come from the
    purchases after each date, so no feature can give them away.
    """
    (trained_on, early), (tested_on, late) = snapshots.items()
    train, test = stabilize(future_frame(early, sales, trained_on)), stabilize(future_frame(late, sales, tested_on))
    about = {"trained_on": trained_on, "tested_on": tested_on, "target": f"no purchase in the following {FUTURE_DAYS} days"}
    return _train(train, test, path, seed, about)


def report_frame(spark: SparkSession, metadata: dict) -> DataFrame:
    """The winner's classification report, as saved with the model."""
    rows = [tuple(r[c] for c in ("class_label", "precision", "recall", "f1", "support")) for r in metadata["classification_report"]]
    return spark.createDataFrame(rows, "class_label string, precision double, recall double, f1 double, support long")


def metadata_frame(spark: SparkSession, metadata: dict) -> DataFrame:
    """The metadata's headline fields as a one-row table."""
    m = metadata
    return spark.createDataFrame(
        [(m["model_type"], m["train_rows"], m["test_rows"], m["churn_rate"], m["auc"], m["baseline_auc"], m["lift"], m["features"])],
        "model_type string, train_rows long, test_rows long, churn_rate double, auc double, baseline_auc double, lift double, features array<string>",
    )


def load_metadata(spark: SparkSession, path: str) -> dict:
    """Read back the metadata saved with a model."""
    return json.loads(spark.read.json(f"{path}/metadata").first().metadata)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/model")


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score every row of a churn feature frame: (customer_id, churn_score, risk_tier, is_predicted_churned)."""
    frame = features.select("customer_id", *model_inputs(features))
    p = F.col("_p")
    return churn_probability(model, frame).select("customer_id", *risk_tiers(p))


def score_requests(model: PipelineModel, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictions, rejected) for scoring requests: rejected rows keep their reasons."""
    checked = validate_scoring_rows(requests)
    ok = checked.filter("accepted")
    frame = ok.select("request_id", "customer_id", *model_inputs(ok))
    preds = churn_probability(model, frame).select("request_id", "customer_id", *risk_tiers(F.col("_p")))
    return preds, checked.filter("NOT accepted")


def score_file(model: PipelineModel, requests: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Write predictions as CSV with a header and rejected requests (with reasons) to a quarantine."""
    preds, rejected = score_requests(model, requests)
    preds.write.mode("overwrite").option("header", True).csv(out_path)
    rejected.withColumn("reasons", F.to_json("reasons")).write.mode("overwrite").option("header", True).csv(quarantine_path)
    return preds


def logistic_coefficients(model: PipelineModel) -> DataFrame:
    """(position, term, coefficient): intercept first, then the features, on the standardised scale."""
    lr = model.stages[-1]
    spark = SparkSession.getActiveSession()
    rows = [(0, "intercept", float(lr.intercept))] + [
        (i + 1, f, float(v)) for i, (f, v) in enumerate(zip(FEATURES, lr.coefficients.toArray().tolist()))]
    return spark.createDataFrame(rows, "position int, term string, coefficient double")


def forest_importances(model: PipelineModel) -> DataFrame:
    """(feature, importance, position): impurity-decrease shares, descending, ties in model order."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    order = sorted(range(len(FEATURES)), key=lambda i: (-imp[i], i))
    spark = SparkSession.getActiveSession()
    rows = [(FEATURES[i], float(imp[i]), pos + 1) for pos, i in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, importance double, position int")


def rule_score_evaluation(features: DataFrame, rule_scores: DataFrame) -> DataFrame:
    """Churn labels of the feature mart scored by the rule-based churn score (0-100)."""
    return features.select("customer_id", F.when(F.col("is_churned"), 1).otherwise(0).alias("label")).join(
        rule_scores.select("customer_id", F.col("churn_score").cast("double").alias("score")), "customer_id", "inner")


# ------------------------------------------------------------- reference SQL

def _prepared_sql() -> str:
    from tillstar.plans.marts import CHURN_FEATURES_SQL

    return f"""
SELECT customer_id, CAST(spend_prev_90d AS DOUBLE) AS spend_prev_90d,
       CAST(coalesce(CASE WHEN isnan(return_rate) THEN NULL ELSE return_rate END, 0) AS DOUBLE) AS return_rate,
       CAST(coalesce(avg_days_between_purchases, 0) AS DOUBLE) AS avg_days_between_purchases,
       CAST(purchase_count AS DOUBLE) AS purchase_count,
       CASE WHEN loyalty_member THEN 1.0 ELSE 0.0 END AS loyalty_member,
       CASE WHEN is_churned THEN 1 ELSE 0 END AS label
FROM ({CHURN_FEATURES_SQL})
"""


PREPARE_TRAINING_FRAME_SQL = _prepared_sql()

STRATIFIED_SPLIT_SQL = f"""
WITH p AS ({PREPARE_TRAINING_FRAME_SQL}),
r AS (
  SELECT customer_id, label,
         row_number() OVER (PARTITION BY label ORDER BY ('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT, customer_id) AS rk,
         count(*) OVER (PARTITION BY label) AS n
  FROM p)
SELECT customer_id, label, CASE WHEN rk <= (2 * n + 5) // 10 THEN 'test' ELSE 'train' END AS split FROM r
"""

_TRAIN_SQL = f"SELECT p.* FROM ({PREPARE_TRAINING_FRAME_SQL}) p JOIN ({STRATIFIED_SPLIT_SQL}) s USING (customer_id) WHERE s.split = 'train'"

CLASS_BALANCE_SQL = f"""
WITH t AS ({_TRAIN_SQL}), g AS (SELECT label, count(*) AS rows FROM t GROUP BY label)
SELECT label, rows, CAST(rows AS DOUBLE) / sum(rows) OVER () AS share,
       CAST(sum(rows) OVER () AS DOUBLE) / (2 * rows) AS weight FROM g
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH t AS ({_TRAIN_SQL})
SELECT * FROM (
  SELECT 1 AS position, 'spend_prev_90d' AS feature, avg(spend_prev_90d) AS mean, stddev_pop(spend_prev_90d) AS std FROM t
  UNION ALL SELECT 2, 'return_rate', avg(return_rate), stddev_pop(return_rate) FROM t
  UNION ALL SELECT 3, 'avg_days_between_purchases', avg(avg_days_between_purchases), stddev_pop(avg_days_between_purchases) FROM t
  UNION ALL SELECT 4, 'purchase_count', avg(purchase_count), stddev_pop(purchase_count) FROM t
  UNION ALL SELECT 5, 'loyalty_member', avg(loyalty_member), stddev_pop(loyalty_member) FROM t)
"""


def _leakage_sql() -> str:
    from tillstar.plans.marts import CHURN_FEATURES_SQL

    return f"""
WITH f AS ({CHURN_FEATURES_SQL}),
c AS (SELECT 'old' AS cohort UNION ALL SELECT 'recent'),
g AS (SELECT CASE WHEN days_since_last_purchase > 92 THEN 'old' ELSE 'recent' END AS cohort, count(*) AS rows,
             avg(CASE WHEN is_churned THEN 1.0 ELSE 0.0 END) AS churn_rate FROM f GROUP BY 1),
j AS (SELECT c.cohort, coalesce(g.rows, 0) AS rows, g.churn_rate FROM c LEFT JOIN g USING (cohort))
SELECT cohort, rows, churn_rate,
       coalesce((SELECT max(churn_rate) FROM j WHERE cohort = 'old') > 0.85
            AND (SELECT max(churn_rate) FROM j WHERE cohort = 'recent') < 0.15, false) AS leakage
FROM j
"""


LEAKAGE_AUDIT_SQL = _leakage_sql()


def _rule_eval_sql() -> str:
    from tillstar.plans.marts import CHURN_FEATURES_SQL
    from tillstar.plans.views import RULE_CHURN_SCORE_SQL

    return f"""
SELECT f.customer_id, CASE WHEN f.is_churned THEN 1 ELSE 0 END AS label, CAST(r.churn_score AS DOUBLE) AS score
FROM ({CHURN_FEATURES_SQL}) f JOIN ({RULE_CHURN_SCORE_SQL}) r ON f.customer_id = r.customer_id
"""


_RULE_EVAL_SQL = _rule_eval_sql()

ROC_AUC_SQL = f"""
WITH e AS ({_RULE_EVAL_SQL}),
s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM e GROUP BY score),
c AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM s)
SELECT CASE WHEN sum(pos) * sum(neg) > 0
            THEN sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
FROM c
"""

_PREDICTED_SQL = f"SELECT label, CASE WHEN score >= 50 THEN 1 ELSE 0 END AS prediction FROM ({_RULE_EVAL_SQL})"

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_PREDICTED_SQL}),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, prediction)),
c AS (SELECT cells.label, cells.prediction, count(p.label) AS count
      FROM cells LEFT JOIN p ON cells.label = p.label AND cells.prediction = p.prediction GROUP BY 1, 2)
SELECT label, prediction, count, CASE WHEN sum(count) OVER () > 0 THEN CAST(count AS DOUBLE) / sum(count) OVER () END AS share FROM c
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH p AS ({_PREDICTED_SQL}),
a AS (
  SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tp0, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp1,
         count(*) FILTER (WHERE prediction = 0) AS pp0, count(*) FILTER (WHERE prediction = 1) AS pp1,
         count(*) FILTER (WHERE label = 0) AS s0, count(*) FILTER (WHERE label = 1) AS s1, count(*) AS n FROM p),
m AS (
  SELECT *, CASE WHEN pp0 > 0 THEN tp0 / pp0 ELSE 0 END AS pr0, CASE WHEN s0 > 0 THEN tp0 / s0 ELSE 0 END AS rc0,
            CASE WHEN pp1 > 0 THEN tp1 / pp1 ELSE 0 END AS pr1, CASE WHEN s1 > 0 THEN tp1 / s1 ELSE 0 END AS rc1 FROM a),
f AS (
  SELECT *, CASE WHEN pr0 + rc0 > 0 THEN 2 * pr0 * rc0 / (pr0 + rc0) ELSE 0 END AS f0,
            CASE WHEN pr1 + rc1 > 0 THEN 2 * pr1 * rc1 / (pr1 + rc1) ELSE 0 END AS f1,
            CASE WHEN n > 0 THEN s0 / n ELSE 0 END AS w0, CASE WHEN n > 0 THEN s1 / n ELSE 0 END AS w1 FROM m)
SELECT '0' AS class_label, pr0::DOUBLE AS precision, rc0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', pr1, rc1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp0 + tp1) / n ELSE 0 END, n FROM f
UNION ALL SELECT 'macro avg', (pr0 + pr1) / 2, (rc0 + rc1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', pr0 * w0 + pr1 * w1, rc0 * w0 + rc1 * w1, f0 * w0 + f1 * w1, n FROM f
"""

VALIDATE_SCORING_ROWS_SQL = """
SELECT request_id, customer_id, len(r) = 0 AS accepted, r AS reasons FROM (
  SELECT request_id, customer_id, list_filter([
    CASE WHEN spend_prev_90d IS NULL THEN 'missing_spend_prev_90d' END,
    CASE WHEN purchase_count IS NULL THEN 'missing_purchase_count' END,
    CASE WHEN loyalty_member IS NULL THEN 'missing_loyalty_member' END], lambda x: x IS NOT NULL) AS r
  FROM churn_requests)
"""
