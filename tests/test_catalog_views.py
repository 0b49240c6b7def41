"""Published views return what their analyses return, also after the source tables change."""

import pytest

from tillstar.plans import catalog_views, views
from tillstar.session import scratch_path
from tillstar.sources.schemas import SCHEMAS
from tillstar.sources.snapshot import ensure_namespace


def same(view, query):
    return view.columns == query.columns and [t for _, t in view.dtypes if "decimal" not in t] == [t for _, t in query.dtypes if "decimal" not in t] and view.exceptAll(query).isEmpty() and query.exceptAll(view).isEmpty()


@pytest.fixture(scope="module")
def published(spark, odd):
    root = scratch_path(spark, "t-views")
    ensure_namespace(spark, "views_source", f"{root}/source")
    ensure_namespace(spark, "views_target", f"{root}/target")
    for name in catalog_views.SOURCES:
        rows = spark.read.schema(SCHEMAS[name]).parquet(f"{odd}/{name}.parquet")
        (rows.filter("sale_date >= '2024-06-01'") if name == "fact_sales" else rows).write.saveAsTable(f"views_source.{name}")
    counts = [catalog_views.publish_views(spark, "views_source", "views_target").collect() for _ in range(2)]
    spark.read.schema(SCHEMAS["fact_sales"]).parquet(f"{odd}/fact_sales.parquet").filter("sale_date < '2024-06-01' or sale_date is null").write.insertInto("views_source.fact_sales")
    return counts


@pytest.mark.parametrize("view", catalog_views.VIEWS)
def test_view_follows_its_source(spark, published, view):
    tables = {name: spark.table(f"views_source.{name}") for name in catalog_views.SOURCES}
    query = getattr(views, catalog_views.VIEWS[view][0])
    wanted = {"fact": "fact_sales", "customers": "dim_customer", "products": "dim_product", "stores": "dim_store"}
    arguments = [tables[wanted[a]] for a in query.__code__.co_varnames[: query.__code__.co_argcount] if a in wanted]
    got, expected = spark.table(f"views_target.{view}").cache(), query(*arguments).cache()
    doubles = [c for c, t in got.dtypes if t == "double" and c.startswith(("avg_unit", "avg_inventory"))]  # means depend on the order of rows
    assert same(got.drop(*doubles), expected.drop(*doubles)) and got.count() > 0
    first, second = published
    assert first == second and {r.view_name: r.query_name for r in first} == {v: q for v, (q, _) in catalog_views.VIEWS.items()}
