"""Runnable jobs: each takes a session and a warehouse folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the raw
tables of the folder, apply the staging clean-up where the job is defined on
cleaned data, and hand the frames to the operators.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_AS_OF
from tillstar.operators import cleaning, history, incremental, quality
from tillstar.plans import anomalies, baskets, catalog_views, churn_model, customers, demand, kpis, mart_audit, marts, persons, prices, views, warehouse
from tillstar.plans.staging import Staging
from tillstar.session import scratch_path, stabilize
from tillstar.sources import sinks, snapshot, stored
from tillstar.sources.schemas import RAW_TABLES, STAR_TABLES
from tillstar.sources.tables import table_path
from tillstar.streaming import ingest


# ------------------------------------------------------------------ staging

def clean_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return Staging.open(spark, folder).sales


def clean_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return Staging.open(spark, folder).customers


def clean_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return Staging.open(spark, folder).products


def clean_stores_job(spark: SparkSession, folder: str) -> DataFrame:
    return Staging.open(spark, folder).stores


def clean_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return Staging.open(spark, folder).dates


def dedup_latest_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_latest(Staging.open(spark, folder).raw.fact_sales)


# -------------------------------------------------------------------- marts

def product_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    st = Staging.open(spark, folder)
    return marts.product_performance(st.sales, st.products)


def store_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    st = Staging.open(spark, folder)
    return marts.store_performance(st.sales, st.stores)


def regional_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    st = Staging.open(spark, folder)
    return marts.regional_sales(st.sales, st.stores, st.products)


def daily_sales_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    st = Staging.open(spark, folder)
    return marts.daily_sales_trends(st.sales, st.dates)


def customer_lifetime_value_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    st = Staging.open(spark, folder)
    return marts.customer_lifetime_value(st.sales, st.customers, as_of)


def churn_features_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the churn features and store them by date; returns what was stored."""
    st = Staging.open(spark, folder)
    features = marts.churn_features(st.sales, st.customers, as_of)
    path = scratch_path(spark, "churn-features")
    marts.write_churn_features(features, path)
    return spark.read.schema(features.schema).parquet(path)


def mart_audit_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Store the six marts, then run their declared tests; a failing one flags the run in the log."""
    st = Staging.open(spark, folder)
    root = scratch_path(spark, "marts")
    stored = {}
    for name, mart in warehouse.all_marts(st.sales, st.customers, st.products, st.stores, st.dates, as_of).items():
        mart.write.parquet(f"{root}/{name}")
        stored[name] = spark.read.schema(mart.schema).parquet(f"{root}/{name}")
    audit = stabilize(mart_audit.audit_marts(stored))
    _flag_failures("mart audit", audit.select(
        F.col("mart").alias("table_name"), F.concat_ws("_", "test", "column_name").alias("rule"), F.lit("error").alias("severity"), "failing_rows"))
    return audit


def _flag_failures(what: str, audit: DataFrame) -> None:
    try:
        quality.assert_audit_passed(audit)
    except quality.DataQualityError as failure:
        logging.getLogger("tillstar.quality").error("%s failed: %s", what, failure)


# -------------------------------------------------------------------- views

def _raw(spark, folder):
    return Staging.open(spark, folder).raw


def yoy_sales_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    return views.yoy_sales_growth(_raw(spark, folder).fact_sales)


def rfm_segments_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _raw(spark, folder)
    return views.rfm_segments(w.fact_sales, w.dim_customer, as_of)


def rfm_scores_basic_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _raw(spark, folder)
    return views.rfm_scores_basic(w.fact_sales, w.dim_customer, as_of)


def churn_risk_detection_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _raw(spark, folder)
    return views.churn_risk_detection(w.fact_sales, w.dim_customer, as_of)


def churn_risk_basic_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.churn_risk_basic(_raw(spark, folder).fact_sales, as_of)


def rule_churn_score_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _raw(spark, folder)
    return views.rule_churn_score(w.fact_sales, w.dim_customer, as_of)


def inventory_turnover_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return views.inventory_turnover_analysis(w.fact_sales, w.dim_product)


def inventory_turnover_basic_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return views.inventory_turnover_basic(w.fact_sales, w.dim_product)


def store_performance_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return views.store_performance_ranking(w.fact_sales, w.dim_store)


def store_ranking_basic_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return views.store_ranking_basic(w.fact_sales, w.dim_store)


def daily_sales_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return views.daily_sales_summary(w.fact_sales, w.dim_store, w.dim_product)


def sales_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return views.sales_daily(w.fact_sales, w.dim_store, w.dim_product)


# --------------------------------------------------------------------- KPIs

def price_realization_job(spark: SparkSession, folder: str) -> DataFrame:
    st = Staging.open(spark, folder)
    return kpis.price_realization(st.sales, history.scd2_apply(st.raw.dim_product, st.raw.product_updates))


def store_closure_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    st = Staging.open(spark, folder)
    return kpis.store_closure_impact(st.sales, st.raw.dim_store)


def price_change_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return prices.price_change_impact(raw.fact_sales, history.scd2_apply(raw.dim_product, raw.product_updates))


def basket_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return baskets.basket_metrics(raw.receipts, raw.receipt_lines)


def product_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_affinity(_raw(spark, folder).receipt_lines)


def sales_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.sales_anomalies(Staging.open(spark, folder).sales)


def customer_identity_resolution_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    path = scratch_path(spark, "identities")
    return persons.customer_identity_resolution(cleaning.dedup_latest(raw.fact_sales), raw.dim_customer, path)


def payment_method_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.payment_method_mix(_raw(spark, folder).fact_sales)


def monthly_sales_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_sales_trend(_raw(spark, folder).fact_sales)


def top_products_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    w = _raw(spark, folder)
    return kpis.top_products(w.fact_sales, w.dim_product, k)


def customer_activity_status_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _raw(spark, folder)
    return kpis.customer_activity_status(w.dim_customer, w.fact_sales, as_of)


def region_store_type_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return kpis.region_store_type_sales(w.fact_sales, w.dim_store)


def store_revenue_in_range_job(spark: SparkSession, folder: str, start="2025-01-01", end="2025-01-31") -> DataFrame:
    return kpis.store_revenue_in_range(Staging.open(spark, folder).sales, start, end)


def sales_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_kpis(_raw(spark, folder).fact_sales)


def store_space_productivity_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return kpis.store_space_productivity(w.fact_sales, w.dim_store)


def category_season_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return kpis.category_season_sales(w.fact_sales, w.dim_product)


def discount_response_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return kpis.discount_response(w.fact_sales, w.dim_product)


def customer_kpis_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _raw(spark, folder)
    return kpis.customer_kpis(w.dim_customer, w.fact_sales, as_of)


def inventory_movers_job(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.inventory_movers(inventory_turnover_analysis_job(spark, folder))


def outreach_lists_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return kpis.outreach_lists(rfm_segments_job(spark, folder, as_of), churn_risk_detection_job(spark, folder, as_of))


def churn_risk_by_loyalty_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return kpis.churn_risk_by_loyalty(churn_risk_detection_job(spark, folder, as_of))


def customer_tenure_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.customer_tenure_value(_raw(spark, folder).fact_sales)


def executive_scorecard_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    sales = Staging.open(spark, folder).sales
    return kpis.executive_scorecard(sales, marts.at_risk_count(sales, as_of))


def period_and_weekday_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.period_and_weekday_sales(daily_sales_trends_job(spark, folder))


def customer_segment_mix_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return kpis.customer_segment_mix(customer_lifetime_value_job(spark, folder, as_of))


def top_bottom_n_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    st = Staging.open(spark, folder)
    return kpis.top_bottom_n({
        "customer": (marts.customer_value_totals(st.sales), "customer_id", "lifetime_value"),
        "store": (marts.store_performance(st.sales, st.stores), "store_id", "total_revenue"),
        "product": (marts.product_performance(st.sales, st.products), "product_id", "total_revenue"),
    }, n)


# ------------------------------------------------------------------ quality

def _tables(spark, folder, names=RAW_TABLES):
    w = _raw(spark, folder)
    return {n: w.table(n) for n in names}


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, folder))


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    keys = {
        "fact_sales": ["sale_id"], "dim_customer": ["customer_id"], "dim_store": ["store_id", "store_code"],
        "dim_product": ["product_id", "product_code"], "dim_date": ["date_id", "date_value"],
    }
    return quality.check_unique(_tables(spark, folder, list(keys)), keys)


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return quality.check_foreign_keys(w.fact_sales, [
        ("store_id", w.dim_store, "store_id"),
        ("product_id", w.dim_product, "product_id"),
        ("customer_id", w.dim_customer, "customer_id"),
    ])


def check_sales_constraints_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_sales_constraints(_raw(spark, folder).fact_sales)


def check_business_rules_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.check_business_rules(_raw(spark, folder).fact_sales, as_of)


def check_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(_raw(spark, folder).fact_sales)


def check_not_null_proportion_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null_proportion(_raw(spark, folder).fact_sales)


def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_row_counts(_tables(spark, folder))


def data_quality_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared test; when an error rule fails, the run is flagged failed in the log.

    Pipelines that must stop on failure call ``quality.assert_audit_passed``.
    """
    audit = stabilize(quality.data_quality_audit(_tables(spark, folder, STAR_TABLES)))
    _flag_failures("data quality audit", audit)
    return audit


def conform_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the fact into a conformed table and a quarantine; report every row from what was stored."""
    w = _raw(spark, folder)
    checked = quality.conform_sales(w.fact_sales, w.dim_store, w.dim_product, w.dim_customer)
    root = scratch_path(spark, "conform")
    quality.write_conformed(checked, root)
    return spark.read.schema(checked.schema).parquet(root).select("sale_id", "updated_at", "accepted", "failed_rules")


def check_freshness_job(spark: SparkSession, folder: str, now="2025-11-01 05:00:00") -> DataFrame:
    return quality.check_freshness(_tables(spark, folder, list(quality.FRESHNESS_SLA_HOURS)), now)


def late_arrival_audit_job(spark: SparkSession, folder: str, lookback_days: int = 2) -> DataFrame:
    return quality.late_arrival_audit(_raw(spark, folder).fact_sales, lookback_days)


# ------------------------------------------------------------------ history

def scd2_apply_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product history, stored as its own table with the current versions published beside it."""
    w = _raw(spark, folder)
    root = scratch_path(spark, "product-history")
    history.publish_product_history(history.scd2_apply(w.dim_product, w.product_updates),
                                    f"{root}/product_history", f"{root}/dim_product_current")
    return spark.read.parquet(f"{root}/product_history")


def scd2_point_in_time_join_job(spark: SparkSession, folder: str) -> DataFrame:
    st = Staging.open(spark, folder)
    return history.scd2_point_in_time_join(st.sales, history.scd2_apply(st.raw.dim_product, st.raw.product_updates))


def scd1_upsert_stores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the store dimension to a working table, apply the changes in place, read it back."""
    w = _raw(spark, folder)
    path = scratch_path(spark, "stores") + "/dim_store"
    stored.replace_table(w.dim_store, path)
    stored.replace_table(history.scd1_upsert(stored.read_current(spark, path), w.store_updates), path)
    return stored.read_current(spark, path)


def conformed_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed fact, stored partitioned by sale month and read back."""
    path = scratch_path(spark, "conformed") + "/fct_sales"
    history.write_conformed_sales(history.conformed_sales(_raw(spark, folder).fact_sales), path)
    cols = ["sale_key", "sale_id", "date_id", "sale_month", "store_id", "product_id", "customer_id", "quantity",
            "net_amount", "cost_amount", "margin_amount", "is_return"]
    return spark.read.parquet(path).select(*cols)


def refresh_customer_lifetime_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the customer dimension to a working table, replace it with the refreshed rows, read it back."""
    w = _raw(spark, folder)
    path = scratch_path(spark, "customers") + "/dim_customer"
    stored.replace_table(w.dim_customer, path)
    stored.replace_table(history.refresh_customer_lifetime(stored.read_current(spark, path), w.fact_sales), path)
    return stored.read_current(spark, path)


def check_scd_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_scd_ranges(scd2_apply_products_job(spark, folder))


# ---------------------------------------------------------------- customers

def phone_identity_job(spark: SparkSession, folder: str) -> DataFrame:
    return customers.phone_identity(_raw(spark, folder).fact_sales)


def loyalty_conversion_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    st = Staging.open(spark, folder)
    return customers.loyalty_conversion_funnel(st.sales, st.raw.dim_customer)


def customer_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(Staging.open(spark, folder).sales)


def approx_daily_unique_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    w = _raw(spark, folder)
    return customers.approx_daily_unique_customers(w.fact_sales, w.dim_store)


def approx_customer_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    st = Staging.open(spark, folder)
    return customers.approx_value_quantiles(marts.customer_value_totals(st.sales))


# -------------------------------------------------------------- incremental

def incremental_extract_job(spark: SparkSession, folder: str, run_date="2025-10-31", lookback_days: int = 2) -> DataFrame:
    """The nightly extract, written under the run date's folder of a scratch area and read back."""
    extract = incremental.incremental_extract(_raw(spark, folder).fact_sales, run_date, lookback_days)
    path = incremental.write_extract(extract, scratch_path(spark, "extract"), run_date)
    return spark.read.parquet(path)


# ------------------------------------------------------------ sources/sinks

def snapshot_export_job(spark: SparkSession, folder: str, run_date="2025-10-31") -> DataFrame:
    """Export the five source tables, dimensions first, to a dated snapshot in a scratch area."""
    w = _raw(spark, folder)
    order = ("dim_store", "dim_product", "dim_customer", "dim_date", "fact_sales")
    return snapshot.snapshot_export(spark, {t: w.table(t) for t in order}, scratch_path(spark, "snapshot"), run_date)


def snapshot_load_job(spark: SparkSession, folder: str, run_date="2025-10-31") -> DataFrame:
    """Export a snapshot, then load it into a fresh raw namespace."""
    w = _raw(spark, folder)
    root = scratch_path(spark, "snapshot")
    order = ("dim_store", "dim_product", "dim_customer", "dim_date", "fact_sales")
    snapshot.snapshot_export(spark, {t: w.table(t) for t in order}, root, run_date)
    ns = "raw_" + root.rsplit("-", 1)[-1]
    return snapshot.snapshot_load(spark, root, run_date, ns, f"{root}/{ns}")


def external_table_copy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Query the fact's Parquet files in place as a table, then copy them into a managed table."""
    root = scratch_path(spark, "external")
    ns = "ext_" + root.rsplit("-", 1)[-1]
    snapshot.ensure_namespace(spark, ns, f"{root}/{ns}")
    return snapshot.external_table_copy(spark, table_path(folder, "fact_sales"), f"{ns}.fact_sales_files", f"{ns}.fact_sales")


def partitioned_fact_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact partitioned by sale day and report each stored partition."""
    path = scratch_path(spark, "partitioned") + "/fact_sales"
    sinks.partitioned_sink(_raw(spark, folder).fact_sales, path, "sale_date")
    return sinks.partition_summary(spark, path)


def publish_analytic_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the source tables where they lie and publish the analyses over them as views."""
    root = scratch_path(spark, "views")
    tag = root.rsplit("-", 1)[-1]
    for namespace in (f"source_{tag}", f"analytics_{tag}"):
        snapshot.ensure_namespace(spark, namespace, f"{root}/{namespace}")
    for table in catalog_views.SOURCES:
        snapshot.external_table(spark, table_path(folder, table), f"source_{tag}.{table}")
    return catalog_views.publish_views(spark, f"source_{tag}", f"analytics_{tag}")


def warehouse_build_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Full nightly rebuild into fresh raw, staging and marts namespaces."""
    root = scratch_path(spark, "warehouse")
    tag = root.rsplit("-", 1)[-1]
    return warehouse.warehouse_build(spark, folder, root, as_of, (f"raw_{tag}", f"staging_{tag}", f"marts_{tag}")).select(
        F.regexp_replace("object_name", f"_{tag}$", "").alias("object_name"), "layer", "row_count")


# ---------------------------------------------------------------- churn model

_TRAINED: dict[tuple, str] = {}


def _version(spark: SparkSession, folder: str) -> tuple:
    """Names the session and the sales and customers that a model was trained on."""
    changed = (stored.changed_at(spark, table_path(folder, t)) for t in ("fact_sales", "dim_customer"))
    return spark.sparkContext.applicationId, folder, *changed


def _features(spark, folder):
    return churn_features_job(spark, folder)


def _split(spark, folder):
    frame = stabilize(churn_model.stratified_split(churn_model.prepare_training_frame(_features(spark, folder))))
    return frame.filter(F.col("split") == "train"), frame.filter(F.col("split") == "test")


def _model_path(spark: SparkSession, folder: str) -> str:
    """Train once per session and state of the tables; later jobs load the saved model."""
    key = _version(spark, folder)
    if key not in _TRAINED:
        path = scratch_path(spark, "churn-model")
        churn_model.train_churn_model(_features(spark, folder), path)
        _TRAINED[key] = path
    return _TRAINED[key]


def prepare_training_frame_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_model.prepare_training_frame(_features(spark, folder))


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_model.stratified_split(prepare_training_frame_job(spark, folder)).select("customer_id", "label", "split")


def class_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_model.class_balance(_split(spark, folder)[0])


def leakage_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_model.leakage_audit(_features(spark, folder))


def standardize_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_model.standardize_fit(_split(spark, folder)[0])


def baseline_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _split(spark, folder)
    return churn_model.baseline_scores(train, test)


def train_logistic_job(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _split(spark, folder)
    train = churn_model.with_class_weights(train)
    stats = [r.asDict() for r in churn_model.standardize_fit(train).orderBy("position").collect()]
    return churn_model.logistic_coefficients(churn_model.fit_logistic(train, stats, train.count()))


def train_random_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted forest's shape and its test AUC."""
    train, test = _split(spark, folder)
    forest = churn_model.fit_forest(churn_model.with_class_weights(train))
    rf = forest.stages[-1]
    auc = churn_model.roc_auc(churn_model.churn_probability(forest, test).select("label", F.col("_p").alias("score")))
    return auc.select(
        F.lit("random_forest").alias("model"), F.lit(rf.getNumTrees).alias("num_trees"),
        F.lit(rf.getOrDefault("maxDepth")).alias("max_depth"), F.lit(rf.totalNumNodes).alias("total_nodes"),
        F.col("auc").alias("test_auc"),
    )


def feature_importances_job(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _split(spark, folder)
    return churn_model.forest_importances(churn_model.fit_forest(churn_model.with_class_weights(train)))


def _rule_evaluation(spark, folder):
    return churn_model.rule_score_evaluation(_features(spark, folder), rule_churn_score_job(spark, folder))


def roc_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_model.roc_auc(_rule_evaluation(spark, folder))


def _rule_predictions(spark, folder):
    return _rule_evaluation(spark, folder).withColumn("prediction", F.when(F.col("score") >= 50, 1).otherwise(0))


def confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_model.confusion_matrix(_rule_predictions(spark, folder))


def classification_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_model.classification_report(_rule_predictions(spark, folder))


def select_best_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return churn_model.train_churn_model(_features(spark, folder)).candidates


def train_churn_model_job(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "churn-model")
    churn_model.train_churn_model(_features(spark, folder), path)
    _TRAINED[_version(spark, folder)] = path
    return churn_model.metadata_frame(spark, churn_model.load_metadata(spark, path))


def future_churn_model_job(spark: SparkSession, folder: str, train_as_of="2025-04-30", test_as_of="2025-07-31") -> DataFrame:
    """Train on who stayed away after one quarter's end, test on the next; the saved winner's report."""
    st = Staging.open(spark, folder)
    path = scratch_path(spark, "future-churn-model")
    snapshots = {d: marts.churn_features(st.sales, st.customers, d) for d in (train_as_of, test_as_of)}
    churn_model.train_future_churn_model(snapshots, st.sales, path)
    return churn_model.report_frame(spark, churn_model.load_metadata(spark, path))


def score_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    path = _model_path(spark, folder)
    out = scratch_path(spark, "churn-scores")
    churn_model.score_churn(churn_model.load_model(path), _features(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def validate_scoring_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the scoring requests; rejected ones (with reasons) go to a quarantine table."""
    checked = stabilize(churn_model.validate_scoring_rows(_raw(spark, folder).churn_requests))
    checked.filter("NOT accepted").write.parquet(scratch_path(spark, "request-quarantine"))
    return checked.select("request_id", "customer_id", "accepted", "reasons")


def score_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the churn request file to CSV (with a quarantine) and read the predictions back."""
    model = churn_model.load_model(_model_path(spark, folder))
    out = scratch_path(spark, "churn-requests")
    churn_model.score_file(model, _raw(spark, folder).churn_requests, f"{out}/predictions", f"{out}/quarantine")
    schema = "request_id long, customer_id long, churn_score double, risk_tier string, is_predicted_churned boolean"
    return spark.read.schema(schema).option("header", True).csv(f"{out}/predictions")


# ------------------------------------------------------------------- demand

def extended_churn_features_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    st = Staging.open(spark, folder)
    return demand.extended_churn_features(st.sales, st.customers, marts.churn_features(st.sales, st.customers, as_of), as_of)


def demand_features_job(spark: SparkSession, folder: str, end=DEFAULT_AS_OF) -> DataFrame:
    st = Staging.open(spark, folder)
    return demand.demand_features(st.sales, st.products, st.dates, end)


def forecast_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return demand.seasonal_naive_metrics(demand_features_job(spark, folder), "2025-10-02", "2025-10-31")


def demand_forecast_job(spark: SparkSession, folder: str, end=DEFAULT_AS_OF) -> DataFrame:
    feats = stabilize(demand_features_job(spark, folder, end))
    return demand.demand_forecast(feats, end)


def prediction_drift_job(spark: SparkSession, folder: str, baseline_as_of="2025-07-31", current_as_of=DEFAULT_AS_OF) -> DataFrame:
    """Drift of the rule-based churn score between two reporting dates."""
    w = _raw(spark, folder)
    early = w.fact_sales.filter(F.col("sale_date") <= F.lit(baseline_as_of).cast("date"))
    base = views.rule_churn_score(early, w.dim_customer, baseline_as_of)
    cur = views.rule_churn_score(w.fact_sales, w.dim_customer, current_as_of)
    return demand.score_drift(base, cur)


# ---------------------------------------------------------------- streaming

def _ingested(spark: SparkSession, folder: str) -> str:
    """Stream the sales files of a folder into a fresh area of the shared scratch folder."""
    root = scratch_path(spark, "stream")
    # The pattern also fits a table that is a single file, which a stream can't be pointed at.
    ingest.stream_sales_ingest(spark, table_path(folder, "fact_sales") + "*", f"{root}/sales", f"{root}/sales_progress")
    return root


def stream_sales_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.read_ingested_sales(spark, f"{_ingested(spark, folder)}/sales")


def stream_daily_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    root = _ingested(spark, folder)
    ingest.stream_daily_sales(spark, f"{root}/sales", f"{root}/daily", f"{root}/daily_progress")
    return ingest.read_daily_totals(spark, f"{root}/daily")
