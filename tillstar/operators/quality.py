"""Data-quality audits.

Parquet enforces no constraints, so the source's NOT NULL, key, foreign-key and
CHECK rules become audits that count failing rows. Each audit evaluates all of
its rules in one aggregation pass over a table (one scan, conditional counts)
and reshapes the single result row with ``unpivot``; foreign keys are checked
on distinct keys first, so the fact is never joined row by row to a dimension.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import DEFAULT_AS_OF, as_date, month_start
from tillstar.operators.dims import small_dimension


class DataQualityError(RuntimeError):
    """Raised when an audit run has failing rules of severity ``error``."""


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


# ----------------------------------------------------------------- not null

def null_counts(table_name: str, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(table_name, column_name, checked_rows, null_rows) for ``columns`` of one table, in one pass."""
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    long = wide.unpivot(["_rows"], [F.col(f"n{i}").alias(c) for i, c in enumerate(cols)], "column_name", "null_rows")
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("_rows").alias("checked_rows"), "null_rows",
    )


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every table; a NaN or blank string is not NULL."""
    return _union(null_counts(n, df) for n, df in tables.items()).withColumn("passed", F.col("null_rows") == 0)


# ------------------------------------------------------------------- unique

def repeated_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Non-NULL values of ``key`` found in two or more rows, with their counts."""
    g = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return g.filter(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"), "occurrences",
    )


def check_unique(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Repeated values of each declared key; no rows means every key is unique."""
    return _union(repeated_keys(t, tables[t], k) for t, ks in keys.items() for k in ks)


# ------------------------------------------------------------- foreign keys

def orphan_keys(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Distinct non-NULL ``fk`` values of ``fact`` absent from ``dim`` with their row counts.

    The fact is reduced to distinct keys (partial aggregation) before the anti
    join, so a hot key costs one row, not millions.
    """
    keys = fact.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_rows"))
    return keys.join(dim.select(F.col(dim_key).alias(fk)), fk, "left_anti")


def check_foreign_keys(fact: DataFrame, rules: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (fact column, dimension, dimension key): orphan rows and distinct orphan keys.

    One pass over the fact serves every rule: each row contributes one
    (column, key) pair per rule, reduced to counts on the map side; a single
    anti join against the union of the dimensions' keys finds the orphans.
    NULL keys are kept in the counts only to give the checked row total.
    """
    pairs = F.array(*[F.struct(F.lit(fk).alias("fk_column"), F.col(fk).cast("long").alias("key")) for fk, _, _ in rules])
    counts = fact.select(F.inline(pairs)).groupBy("fk_column", "key").agg(F.count(F.lit(1)).alias("_rows"))
    dims = _union(
        dim.select(F.lit(fk).alias("fk_column"), F.col(k).cast("long").alias("key")).distinct()
        for fk, dim, k in rules
    )
    orphans = counts.filter(F.col("key").isNotNull()).join(dims, ["fk_column", "key"], "left_anti")
    per_rule = orphans.groupBy("fk_column").agg(
        F.sum("_rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_keys"))
    checked = counts.groupBy("fk_column").agg(F.sum("_rows").alias("checked_rows"))
    names = fact.sparkSession.createDataFrame([(fk,) for fk, _, _ in rules], "fk_column string")
    out = names.join(checked, "fk_column", "left").join(per_rule, "fk_column", "left")
    return out.select(
        "fk_column",
        F.coalesce("checked_rows", F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce("orphan_keys", F.lit(0)).cast("long").alias("orphan_keys"),
    ).withColumn("passed", F.col("orphan_rows") == 0)


# ----------------------------------------------------------- sales CHECKs

def sales_check_rules() -> list[tuple[str, Column]]:
    """The source's CHECK constraints on sales, as (name, predicate); NULL passes."""
    q, net, cost, margin = F.col("quantity"), F.col("net_amount"), F.col("cost_amount"), F.col("margin_amount")
    return [
        ("quantity_positive", q > 0),
        ("net_nonzero", net != 0),
        ("cost_nonzero", cost != 0),
        ("sign_match", ((net > 0) & (cost > 0)) | ((net < 0) & (cost < 0))),
        ("margin_match", F.abs(margin - (net - cost)) <= F.lit(0.01).cast("decimal(3,2)")),
    ]


def _rule_counts(df: DataFrame, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """(rule, checked_rows, failing_rows) for rules given as (name, applies, fails), in one pass."""
    aggs = []
    for i, (_, applies, fails) in enumerate(rules):
        aggs += [F.count_if(applies).alias(f"c{i}"), F.count_if(applies & fails).alias(f"f{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{name}', c{i}, f{i}" for i, (name, _, _) in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, checked_rows, failing_rows)")


def check_sales_constraints(fact: DataFrame) -> DataFrame:
    """Rows failing each CHECK constraint; as in SQL, a rule evaluating to NULL passes."""
    rules = [(n, F.lit(True), ~p) for n, p in sales_check_rules()]
    return _rule_counts(fact, rules).withColumn("passed", F.col("failing_rows") == 0)


BUSINESS_RULES = (
    ("net_nonnegative", "CRITICAL"),
    ("cost_positive", "CRITICAL"),
    ("discount_within_gross", "HIGH"),
    ("return_flag_set", "MEDIUM"),
    ("no_future_dates", "HIGH"),
)


def check_business_rules(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Documented business rules with severities. The sign rules cover purchases only,
    since returns are negative by design."""
    purchase = F.col("is_return") == F.lit(False)
    every = F.lit(True)
    preds = {
        "net_nonnegative": (purchase, F.col("net_amount") < 0),
        "cost_positive": (purchase, F.col("cost_amount") <= 0),
        "discount_within_gross": (every, F.col("discount_amount") > F.col("total_amount")),
        "return_flag_set": (every, F.col("is_return").isNull()),
        "no_future_dates": (every, F.col("sale_date") > as_date(as_of)),
    }
    counts = _rule_counts(fact, [(n, *preds[n]) for n, _ in BUSINESS_RULES])
    sev = F.create_map(*[x for n, s in BUSINESS_RULES for x in (F.lit(n), F.lit(s))])
    return counts.select(
        "rule", sev[F.col("rule")].alias("severity"), "checked_rows", "failing_rows",
        (F.col("failing_rows") == 0).alias("passed"),
    )


# Payment methods the till is expected to send.
ACCEPTED_PAYMENT_METHODS = ("Cash", "Credit Card", "Debit Card", "Mobile Pay")


def check_accepted_values(df: DataFrame, column: str = "payment_method", accepted: Sequence[str] = ACCEPTED_PAYMENT_METHODS) -> DataFrame:
    """Non-NULL values outside ``accepted`` (exact comparison) with their row counts."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.isin(*accepted)).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def check_not_null_proportion(df: DataFrame, at_least: float | Mapping[str, float] = 1.0) -> DataFrame:
    """Share of non-NULL values per column against a floor (one number or one per column)."""
    floors = {c: float(at_least[c] if isinstance(at_least, Mapping) else at_least) for c in df.columns}
    n = null_counts("t", df)
    floor = F.create_map(*[x for c, v in floors.items() for x in (F.lit(c), F.lit(v))])
    share = F.try_divide((F.col("checked_rows") - F.col("null_rows")).cast("double"), F.col("checked_rows").cast("double"))
    return n.select(
        "column_name", floor[F.col("column_name")].alias("at_least"), share.alias("non_null_share"),
    ).withColumn("passed", F.col("non_null_share") >= F.col("at_least"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row count per table, repeated rows counted."""
    return _union(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items())


# --------------------------------------------------------------- SCD ranges

def check_scd_ranges(history: DataFrame, key: str = "product_id") -> DataFrame:
    """Validate a type-2 history: ordered ranges, no gaps or overlaps, one current version."""
    w = Window.partitionBy(key).orderBy("scd_start_date")
    h = history.select(
        key, "scd_start_date", "scd_end_date", "is_current",
        F.lead("scd_start_date").over(w).alias("_next"),
    )
    start, end, nxt = F.col("scd_start_date"), F.col("scd_end_date"), F.col("_next")
    per = h.groupBy(key).agg(
        F.max(F.when(end.isNotNull() & (start > end), 1).otherwise(0)).alias("r1"),
        F.max(F.when(nxt.isNotNull() & (end.isNull() | (nxt != F.date_add(end, 1))), 1).otherwise(0)).alias("r2"),
        F.count_if(end.isNull()).alias("_open"),
        F.max(F.when(~F.col("is_current").eqNullSafe(end.isNull()), 1).otherwise(0)).alias("r4"),
    )
    wide = per.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("r1").alias("f1"), F.sum("r2").alias("f2"),
        F.count_if(F.col("_open") != 1).alias("f3"), F.sum("r4").alias("f4"),
    )
    out = wide.selectExpr(
        "stack(4, 'start_not_after_end', n, f1, 'no_overlap', n, f2, 'one_current', n, f3, 'current_flag', n, f4)"
        " AS (rule, checked_products, failing_products)"
    )
    return out.select(
        "rule", F.col("checked_products").cast("long").alias("checked_products"),
        F.coalesce(F.col("failing_products"), F.lit(0)).cast("long").alias("failing_products"),
    ).withColumn("passed", F.col("failing_products") == 0)


# -------------------------------------------------------------- reconcile

def reconcile_tables(left: DataFrame, right: DataFrame, keys: Sequence[str], rel_tol: float = 1e-9) -> DataFrame:
    """Compare two tables by key: rows on one side only, rows that differ, rows that match.

    Doubles compare within ``rel_tol`` relative; NULL equals NULL.
    """
    keys = list(keys)
    others = [c for c in left.columns if c not in keys]
    dtypes = dict(left.dtypes)
    lhs = left.select(*keys, *[F.col(c).alias(f"l_{c}") for c in others]).withColumn("_l", F.lit(True))
    rhs = right.select(*keys, *[F.col(c).alias(f"r_{c}") for c in others]).withColumn("_r", F.lit(True))
    j = lhs.join(rhs, keys, "full")
    same = F.lit(True)
    for c in others:
        a, b = F.col(f"l_{c}"), F.col(f"r_{c}")
        if dtypes[c] in ("double", "float"):
            close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
            eq = (a.isNull() & b.isNull()) | F.coalesce(a == b, F.lit(False)) | F.coalesce(close, F.lit(False))
        else:
            eq = a.eqNullSafe(b)
        same = same & eq
    both = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    return j.agg(
        F.count_if(F.col("_l").isNotNull()).alias("left_rows"),
        F.count_if(F.col("_r").isNotNull()).alias("right_rows"),
        F.count_if(F.col("_r").isNull()).alias("only_left"),
        F.count_if(F.col("_l").isNull()).alias("only_right"),
        F.count_if(both & ~same).alias("changed"),
        F.count_if(both & same).alias("matched"),
    )


# -------------------------------------------------------------- freshness

# Latency limits in hours of each source table.
FRESHNESS_SLA_HOURS = {"fact_sales": 4, "dim_store": 1, "dim_product": 1, "dim_customer": 4}


def check_freshness(tables: Mapping[str, DataFrame], now, slas: Mapping[str, int] = FRESHNESS_SLA_HOURS) -> DataFrame:
    """Age in hours of each table's newest ``updated_at`` against its limit."""
    now_ts = F.lit(str(now)).cast("timestamp_ntz")
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.max("updated_at").alias("newest_update")).select(
            F.lit(name).alias("table_name"), "newest_update", F.lit(int(slas[name])).alias("sla_hours"),
        ))
    u = _union(parts)
    age = F.timestamp_diff("MICROSECOND", F.col("newest_update"), now_ts).cast("double") / F.lit(3.6e9)
    return u.select("table_name", "newest_update", "sla_hours", age.alias("age_hours")).withColumn(
        "fresh", F.col("age_hours") <= F.col("sla_hours"),
    )


def late_arrival_audit(fact: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Per sale month: lines inserted more than ``lookback_days`` after their sale date,
    which a date-windowed nightly extract would miss."""
    lag = F.datediff(F.to_date("created_at"), F.col("sale_date"))
    late = lag > lookback_days
    g = fact.filter(F.col("sale_date").isNotNull()).groupBy(month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
        F.coalesce(F.sum(F.when(late, F.col("net_amount"))), F.lit(0).cast("decimal(20,2)")).alias("late_net_amount"),
    )
    return g.select(
        "month", "rows", "late_rows",
        F.try_divide(F.col("late_rows").cast("double"), F.col("rows").cast("double")).alias("late_share"),
        "max_lag_days", "late_net_amount",
    )


# ------------------------------------------------------ declared-test audit

# Columns each source table declares NOT NULL.
DECLARED_NOT_NULL = {
    "fact_sales": ("sale_id", "store_id", "product_id", "sale_date", "quantity", "unit_price", "total_amount",
                   "net_amount", "cost_amount", "margin_amount", "payment_method", "is_return"),
    "dim_store": ("store_id", "store_name", "store_code", "region", "country", "city", "store_type",
                  "opening_date", "status"),
    "dim_product": ("product_id", "product_name", "product_code", "category", "unit_cost", "list_price",
                    "status", "scd_start_date", "is_current"),
    "dim_customer": ("customer_id", "loyalty_member"),
    "dim_date": ("date_id", "date_value", "day_of_week", "day_name", "week_of_year", "month", "month_name",
                 "quarter", "fiscal_quarter", "year", "fiscal_year", "is_weekend"),
}

# Primary keys and unique codes.
DECLARED_UNIQUE = {
    "fact_sales": ("sale_id",),
    "dim_store": ("store_id", "store_code"),
    "dim_product": ("product_id", "product_code"),
    "dim_customer": ("customer_id",),
    "dim_date": ("date_id",),
}

# Foreign keys of the fact: (fact column, dimension table, dimension key).
DECLARED_FOREIGN_KEYS = (
    ("store_id", "dim_store", "store_id"),
    ("product_id", "dim_product", "product_id"),
    ("customer_id", "dim_customer", "customer_id"),
)


def data_quality_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared test as (table_name, rule, severity, checked_rows, failing_rows).

    Rules with no failures are reported too. Each table is scanned once for its
    NOT NULL and CHECK rules together.
    """
    parts = []
    fact = tables["fact_sales"]
    for t, cols in DECLARED_NOT_NULL.items():
        df = tables[t]
        rules = [(f"not_null_{c}", F.lit(True), F.col(c).isNull()) for c in cols]
        if t == "fact_sales":
            rules += [(n, F.lit(True), ~p) for n, p in sales_check_rules()]
        parts.append(_rule_counts(df, rules).withColumn("table_name", F.lit(t)))
    for t, keys in DECLARED_UNIQUE.items():
        df = tables[t]
        n = df.agg(F.count(F.lit(1)).alias("checked_rows"))
        for k in keys:
            rep = df.filter(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("_c")).agg(
                F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("long").alias("failing_rows"))
            parts.append(
                n.withColumn("_k", F.lit(1)).join(F.broadcast(rep.withColumn("_k", F.lit(1))), "_k")
                .select(F.lit(f"unique_{k}").alias("rule"), "checked_rows", "failing_rows", F.lit(t).alias("table_name"))
            )
    fk = check_foreign_keys(fact, [(c, tables[d], k) for c, d, k in DECLARED_FOREIGN_KEYS])
    parts.append(fk.select(
        F.concat(F.lit("fk_"), F.col("fk_column")).alias("rule"), "checked_rows",
        F.col("orphan_rows").alias("failing_rows"), F.lit("fact_sales").alias("table_name"),
    ))
    out = _union(p.select("table_name", "rule", "checked_rows", "failing_rows") for p in parts)
    return out.select("table_name", "rule", F.lit("error").alias("severity"), "checked_rows", "failing_rows")


def assert_audit_passed(audit: DataFrame) -> None:
    """Fail the run when any ``error`` rule has failing rows."""
    bad = audit.filter((F.col("severity") == "error") & (F.col("failing_rows") > 0)).select("table_name", "rule").collect()
    if bad:
        raise DataQualityError("failing rules: " + ", ".join(f"{r.table_name}.{r.rule}" for r in bad))


# ------------------------------------------------------ conform to a schema

def conform_to_schema(df: DataFrame, schema, required: Sequence[str] = (), defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Type every row to a declared schema and list what it breaks.

    Columns are cast with ``try_cast`` (a value that does not convert becomes
    NULL and adds ``type_<column>``); absent columns get their default (or
    NULL); a NULL in a ``required`` column adds ``not_null_<column>``. Output:
    the schema's columns, ``failed_rules`` and ``accepted``.
    """
    defaults = dict(defaults or {})
    typed, rules = [], []
    for field in schema.fields:
        name, dtype = field.name, field.dataType.simpleString()
        if name in df.columns:
            value = F.col(name).try_cast(dtype)
            rules.append(F.when(F.col(name).isNotNull() & value.isNull(), F.lit(f"type_{name}")))
        else:
            value = F.lit(defaults.get(name)).cast(dtype)
        typed.append((name, value))
    for c in required:
        value = dict(typed)[c]
        rules.append(F.when(value.isNull(), F.lit(f"not_null_{c}")))
    out = df.select(*[v.alias(n) for n, v in typed], F.array_compact(F.array(*rules)).alias("failed_rules"))
    return out.withColumn("accepted", F.size("failed_rules") == 0)


# ------------------------------------------------------------ conform rows

CONFORM_NOT_NULL = DECLARED_NOT_NULL["fact_sales"]


def conform_sales(fact: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """All fact columns plus ``failed_rules`` (in rule order) and ``accepted``, per input row.

    Store and product keys are checked against broadcast dimensions. Customer
    keys are checked against the set of orphan ids (distinct fact keys missing
    from the customer dimension), which adaptive execution broadcasts when it
    is as small as expected.
    """
    sdim = small_dimension(stores.select(F.col("store_id").alias("_sk")).distinct())
    pdim = small_dimension(products.select(F.col("product_id").alias("_pk")).distinct())
    orphans = orphan_keys(fact, "customer_id", customers, "customer_id").select(
        F.col("customer_id").alias("_ck"), F.lit(True).alias("_corphan"))
    j = (
        fact.join(sdim, F.col("store_id") == F.col("_sk"), "left")
        .join(pdim, F.col("product_id") == F.col("_pk"), "left")
        .join(orphans, F.col("customer_id") == F.col("_ck"), "left")
    )
    checks = [(f"not_null_{c}", F.col(c).isNull()) for c in CONFORM_NOT_NULL]
    checks += [(n, ~F.coalesce(p, F.lit(True))) for n, p in sales_check_rules()]
    checks += [
        ("fk_store", F.col("store_id").isNotNull() & F.col("_sk").isNull()),
        ("fk_product", F.col("product_id").isNotNull() & F.col("_pk").isNull()),
        ("fk_customer", F.col("_corphan").isNotNull()),
    ]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return j.select(*fact.columns, failed.alias("failed_rules")).withColumn("accepted", F.size("failed_rules") == 0)


def write_conformed(checked: DataFrame, path: str) -> None:
    """Store checked rows in one pass: the conformed table and the quarantine are the two
    partitions, ``accepted=true`` and ``accepted=false``; rejected rows list their rules."""
    checked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("accepted").parquet(path)


# ------------------------------------------------------------- reference SQL

def _not_null_sql() -> str:
    from tillstar.sources.schemas import RAW_TABLES, SCHEMAS

    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS checked_rows, "
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, count(*) FILTER (WHERE \"{c}\" IS NULL) = 0 AS passed FROM {t}"
        for t in RAW_TABLES for c in SCHEMAS[t].fieldNames()
    ]
    return "\nUNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()

_UNIQUE_KEYS = {
    "fact_sales": ("sale_id",), "dim_customer": ("customer_id",), "dim_store": ("store_id", "store_code"),
    "dim_product": ("product_id", "product_code"), "dim_date": ("date_id", "date_value"),
}

CHECK_UNIQUE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, ks in _UNIQUE_KEYS.items() for k in ks
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS fk_column, (SELECT count(*) FROM fact_sales) AS checked_rows, count(f.{c}) AS orphan_rows, "
    f"count(DISTINCT f.{c}) AS orphan_keys, count(f.{c}) = 0 AS passed "
    f"FROM fact_sales f WHERE f.{c} IS NOT NULL AND f.{c} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)"
    for c, d, k in DECLARED_FOREIGN_KEYS
)

_SALES_RULES_SQL = (
    ("quantity_positive", "quantity > 0"),
    ("net_nonzero", "net_amount <> 0"),
    ("cost_nonzero", "cost_amount <> 0"),
    ("sign_match", "(net_amount > 0 AND cost_amount > 0) OR (net_amount < 0 AND cost_amount < 0)"),
    ("margin_match", "abs(margin_amount - (net_amount - cost_amount)) <= 0.01"),
)

CHECK_SALES_CONSTRAINTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS rule, count(*) AS checked_rows, count(*) FILTER (WHERE NOT ({p})) AS failing_rows, "
    f"count(*) FILTER (WHERE NOT ({p})) = 0 AS passed FROM fact_sales"
    for n, p in _SALES_RULES_SQL
)

CHECK_BUSINESS_RULES_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS rule, '{s}' AS severity, count(*) FILTER (WHERE {a}) AS checked_rows, "
    f"count(*) FILTER (WHERE ({a}) AND ({f})) AS failing_rows, count(*) FILTER (WHERE ({a}) AND ({f})) = 0 AS passed FROM fact_sales"
    for n, s, a, f in (
        ("net_nonnegative", "CRITICAL", "is_return = false", "net_amount < 0"),
        ("cost_positive", "CRITICAL", "is_return = false", "cost_amount <= 0"),
        ("discount_within_gross", "HIGH", "true", "discount_amount > total_amount"),
        ("return_flag_set", "MEDIUM", "true", "is_return IS NULL"),
        ("no_future_dates", "HIGH", "true", f"sale_date > DATE '{DEFAULT_AS_OF}'"),
    )
)

CHECK_ACCEPTED_VALUES_SQL = """
SELECT payment_method AS value, count(*) AS rows FROM fact_sales
WHERE payment_method IS NOT NULL AND payment_method NOT IN ('Cash', 'Credit Card', 'Debit Card', 'Mobile Pay')
GROUP BY payment_method
"""


def _proportion_sql() -> str:
    from tillstar.sources.schemas import FACT_SALES

    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, 1.0::DOUBLE AS at_least, CAST(count(\"{c}\") AS DOUBLE) / count(*) AS non_null_share, "
        f"CAST(count(\"{c}\") AS DOUBLE) / count(*) >= 1.0 AS passed FROM fact_sales"
        for c in FACT_SALES.fieldNames()
    )


CHECK_NOT_NULL_PROPORTION_SQL = _proportion_sql()


def _row_counts_sql() -> str:
    from tillstar.sources.schemas import RAW_TABLES

    return "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)


TABLE_ROW_COUNTS_SQL = _row_counts_sql()


def _audit_sql() -> str:
    parts = []
    for t, cols in DECLARED_NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, 'not_null_{c}' AS rule, 'error' AS severity, count(*) AS checked_rows, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS failing_rows FROM {t}")
    for n, p in _SALES_RULES_SQL:
        parts.append(f"SELECT 'fact_sales', '{n}', 'error', count(*), count(*) FILTER (WHERE NOT ({p})) FROM fact_sales")
    for t, keys in DECLARED_UNIQUE.items():
        for k in keys:
            parts.append(f"SELECT '{t}', 'unique_{k}', 'error', (SELECT count(*) FROM {t}), "
                         f"coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)), 0)")
    for c, d, k in DECLARED_FOREIGN_KEYS:
        parts.append(f"SELECT 'fact_sales', 'fk_{c}', 'error', (SELECT count(*) FROM fact_sales), "
                     f"count(*) FROM fact_sales WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)")
    return "SELECT table_name, rule, severity, CAST(checked_rows AS BIGINT) AS checked_rows, CAST(failing_rows AS BIGINT) AS failing_rows FROM (\n" + "\nUNION ALL ".join(parts) + ")"


DATA_QUALITY_AUDIT_SQL = _audit_sql()

CONFORM_SALES_SQL = "SELECT sale_id, updated_at, len(r) = 0 AS accepted, r AS failed_rules FROM (SELECT sale_id, updated_at, list_filter([" + ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'not_null_{c}' END" for c in CONFORM_NOT_NULL]
    + [f"CASE WHEN NOT coalesce({p}, true) THEN '{n}' END" for n, p in _SALES_RULES_SQL]
    + [
        "CASE WHEN store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL) THEN 'fk_store' END",
        "CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL) THEN 'fk_product' END",
        "CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) THEN 'fk_customer' END",
    ]
) + "], lambda x: x IS NOT NULL) AS r FROM fact_sales)"

# Checked at 2025-11-01 05:00:00.
CHECK_FRESHNESS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, max(updated_at) AS newest_update, {h} AS sla_hours, "
    f"CAST(epoch_us(TIMESTAMP '2025-11-01 05:00:00') - epoch_us(max(updated_at)) AS DOUBLE) / 3.6e9 AS age_hours, "
    f"CAST(epoch_us(TIMESTAMP '2025-11-01 05:00:00') - epoch_us(max(updated_at)) AS DOUBLE) / 3.6e9 <= {h} AS fresh FROM {t}"
    for t, h in FRESHNESS_SLA_HOURS.items()
)

LATE_ARRIVAL_AUDIT_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(created_at AS DATE) - sale_date > 2) AS late_rows,
       CAST(count(*) FILTER (WHERE CAST(created_at AS DATE) - sale_date > 2) AS DOUBLE) / count(*) AS late_share,
       CAST(max(CAST(created_at AS DATE) - sale_date) AS INTEGER) AS max_lag_days,
       coalesce(sum(net_amount) FILTER (WHERE CAST(created_at AS DATE) - sale_date > 2), 0) AS late_net_amount
FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1
"""


def _scd_ranges_sql() -> str:
    from tillstar.operators.history import SCD2_APPLY_PRODUCTS_SQL

    return f"""
WITH h AS (SELECT *, lead(scd_start_date) OVER (PARTITION BY product_id ORDER BY scd_start_date) AS nxt
           FROM ({SCD2_APPLY_PRODUCTS_SQL})),
p AS (
  SELECT product_id,
    bool_or(scd_end_date IS NOT NULL AND scd_start_date > scd_end_date) AS f1,
    bool_or(nxt IS NOT NULL AND (scd_end_date IS NULL OR nxt <> CAST(scd_end_date + INTERVAL 1 DAY AS DATE))) AS f2,
    count(*) FILTER (WHERE scd_end_date IS NULL) <> 1 AS f3,
    bool_or(is_current IS DISTINCT FROM (scd_end_date IS NULL)) AS f4
  FROM h GROUP BY product_id),
r AS (
  SELECT 'start_not_after_end' AS rule, count(*) AS checked_products, count(*) FILTER (WHERE f1) AS failing_products FROM p
  UNION ALL SELECT 'no_overlap', count(*), count(*) FILTER (WHERE f2) FROM p
  UNION ALL SELECT 'one_current', count(*), count(*) FILTER (WHERE f3) FROM p
  UNION ALL SELECT 'current_flag', count(*), count(*) FILTER (WHERE f4) FROM p)
SELECT rule, checked_products, failing_products, failing_products = 0 AS passed FROM r
"""


CHECK_SCD_RANGES_SQL = _scd_ranges_sql()
