"""Price changes on made-up sales whose answer can be counted by hand."""

from datetime import date

from tillstar.plans.prices import price_change_impact


def test_both_sides_span_the_shorter_period(spark):
    history = [(1, "2024-01-01", 10), (1, "2024-01-05", 10), (1, "2024-01-11", 5), (1, "2024-01-14", 8), (2, "2024-01-01", 0), (2, "2024-01-02", 3)]
    history = spark.createDataFrame(history, "product_id long, scd_start_date string, list_price int")
    # The price holds on 5 January, so the first period has 10 days and the second 3.
    sales = [(1, 1, 1, "2024-01-07", 9, False), (2, 1, 1, "2024-01-08", 2, None), (3, 1, 1, "2024-01-13", 7, False), (3, 2, 1, "2024-01-13", 3, False)]
    sales += [(4, 1, 1, "2024-01-12", 5, True), (5, 1, 1, "2024-01-14", 1, False), (6, 1, None, None, 1, False)]
    sales = spark.createDataFrame(sales, "sale_id long, updated_at int, product_id long, sale_date string, quantity int, is_return boolean")
    got = price_change_impact(sales.withColumn("sale_date", sales.sale_date.cast("date")), history.withColumn("scd_start_date", history.scd_start_date.cast("date")))
    assert sorted((r.product_id, r.changed_on, r.days_compared, r.units_before, r.units_after, r.elasticity) for r in got.collect()) == [
        (1, date(2024, 1, 11), 3, 2, 3, (3 / 2 - 1) / (5 / 10 - 1)),
        (1, date(2024, 1, 14), 3, 3, 1, (1 / 3 - 1) / (8 / 5 - 1)),
        (2, date(2024, 1, 2), 1, 0, 0, None),
    ]
