"""Declared schemas of the source tables.

Reading with a declared schema keeps money decimal, keys 64-bit and audit
timestamps zone-free whatever the writer inferred, and lets streaming readers
start without schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B, _D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_PCT = T.DecimalType(5, 2)
_COORD = T.DecimalType(11, 8)
_DBL = T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACT_SALES = _struct(
    ("sale_id", _L), ("store_id", _L), ("product_id", _L), ("customer_id", _L),
    ("sale_date", _D), ("quantity", _I), ("unit_price", _MONEY), ("total_amount", _MONEY),
    ("discount_pct", _PCT), ("discount_amount", _MONEY), ("net_amount", _MONEY),
    ("cost_amount", _MONEY), ("margin_amount", _MONEY), ("payment_method", _S),
    ("is_return", _B), ("created_at", _TS), ("updated_at", _TS), ("phone_number", _S),
)

DIM_CUSTOMER = _struct(
    ("customer_id", _L), ("loyalty_member", _B), ("join_date", _D),
    ("first_purchase_date", _D), ("last_purchase_date", _D), ("lifetime_purchases", _I),
    ("lifetime_spend", T.DecimalType(12, 2)), ("country", _S), ("status", _S),
    ("created_at", _TS), ("updated_at", _TS),
)

DIM_STORE = _struct(
    ("store_id", _L), ("store_name", _S), ("store_code", _S), ("region", _S), ("country", _S),
    ("city", _S), ("latitude", _COORD), ("longitude", _COORD), ("store_type", _S),
    ("opening_date", _D), ("closing_date", _D), ("store_manager", _S), ("status", _S),
    ("square_meters", _I), ("created_at", _TS), ("updated_at", _TS),
)

DIM_PRODUCT = _struct(
    ("product_id", _L), ("product_name", _S), ("product_code", _S), ("category", _S),
    ("subcategory", _S), ("color", _S), ("size", _S), ("material", _S), ("season", _S),
    ("brand", _S), ("unit_cost", _MONEY), ("list_price", _MONEY), ("status", _S),
    ("scd_start_date", _D), ("scd_end_date", _D), ("is_current", _B),
    ("created_at", _TS), ("updated_at", _TS),
)

DIM_DATE = _struct(
    ("date_id", _I), ("date_value", _D), ("day_of_week", _I), ("day_name", _S),
    ("week_of_year", _I), ("month", _I), ("month_name", _S), ("quarter", _I),
    ("fiscal_quarter", _I), ("year", _I), ("fiscal_year", _I), ("is_weekend", _B),
    ("is_holiday", _B), ("holiday_name", _S),
)

PRODUCT_UPDATES = _struct(
    ("product_id", _L), ("product_code", _S), ("product_name", _S), ("category", _S),
    ("subcategory", _S), ("brand", _S), ("unit_cost", _MONEY), ("list_price", _MONEY),
    ("status", _S), ("effective_date", _D), ("updated_at", _TS),
)

STORE_UPDATES = DIM_STORE

CHURN_REQUESTS = _struct(
    ("request_id", _L), ("customer_id", _L), ("purchase_count", _L),
    ("days_since_last_purchase", _L), ("purchases_l30d", _L), ("purchases_l60d", _L),
    ("purchases_l90d", _L), ("spend_prev_90d", _DBL), ("return_rate", _DBL),
    ("avg_days_between_purchases", _DBL), ("spend_l90d", _DBL), ("spend_trend_ratio", _DBL),
    ("loyalty_member", _B), ("requested_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "fact_sales": FACT_SALES,
    "dim_customer": DIM_CUSTOMER,
    "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "product_updates": PRODUCT_UPDATES,
    "store_updates": STORE_UPDATES,
    "churn_requests": CHURN_REQUESTS,
}

# The five tables of the star schema, dimensions first (the order in which
# they are exported and reloaded so that facts never precede their keys).
STAR_TABLES = ("dim_date", "dim_store", "dim_product", "dim_customer", "fact_sales")

# Every raw table the quality audits cover.
RAW_TABLES = (
    "fact_sales", "dim_customer", "dim_store", "dim_product", "dim_date",
    "product_updates", "store_updates", "churn_requests",
)
