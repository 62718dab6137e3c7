from restock.functions.columns import product_code
from restock.operators import plan_reports

ORDERS = "product_id string, supplier_id string, period_t int, order_cost double"


def test_spend_pivot_takes_any_supplier_id(spark):
    orders = spark.createDataFrame([("a", "S.1", 1, 5.0), ("b", "S.1", 1, 2.0), ("a", "T", 2, 1.0), ("a", "?", 2, 9.0)],
                                   ORDERS)
    suppliers = spark.createDataFrame([("S.1",), ("T",)], "supplier_id string")
    got = {tuple(r) for r in plan_reports.spend_pivot(orders, suppliers).collect()}
    assert got == {(1, "S.1", 7.0, 2), (1, "T", 0.0, 2), (2, "S.1", 0.0, 1), (2, "T", 1.0, 1)}


def test_service_level_has_an_overall_row_without_matches(spark):
    stock = spark.createDataFrame([], "product_id string, period_t int, ending_stock double")
    forecast = spark.createDataFrame([], "product_id string, period_t int, safety_stock double")
    assert [tuple(r) for r in plan_reports.service_level(stock, forecast).collect()] == [(None, 0, None)]


def test_product_code_of_a_very_long_number_is_null(spark):
    ids = spark.createDataFrame([("P" + "9" * 20,), ("P007",), ("x",)], "product_id string")
    assert [r[0] for r in ids.select(product_code()).collect()] == [None, 7, None]
