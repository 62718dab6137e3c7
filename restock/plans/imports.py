"""Loading of planning data kept as headed CSV files.

``load_csv_tables`` reads the files of one folder into typed Parquet tables in
a fresh folder, which every planning job accepts as its input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.session import Workspace
from restock.sources.tables import Tables, read_csv_table

#: File of each table.
CSV_FILES = {
    "products": "products.csv",
    "suppliers": "suppliers.csv",
    "supplier_offers": "supplier_products.csv",
    "demand_history": "historical_demand.csv",
    "weekly_forecast": "forecast_output.csv",
    "planned_orders": "purchase_plan.csv",
    "planned_stock": "stock_plan.csv",
}
#: Values of columns that such files may lack: they hold current offers and one demand per product and day.
DEFAULTS = {
    "supplier_offers": {"quoted_at": "timestamp'1970-01-01'"},
    "demand_history": {"location_id": "0L", "recorded_at": "cast(date as timestamp)"},
}


def load_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> str:
    """Write the CSV files of ``csv_dir`` as typed Parquet tables; returns their folder."""
    ws = Workspace(spark, out_dir, "csv-import")
    for table, file in CSV_FILES.items():
        defaults = DEFAULTS.get(table, {})
        rows = read_csv_table(spark, f"{csv_dir}/{file}", table, optional=tuple(defaults))
        ws.write(rows.withColumns({name: F.expr(value) for name, value in defaults.items() if name not in rows.columns}),
                 f"{table}.parquet")
    return ws.path


def csv_import(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the CSV files of ``csv_dir`` and sum up what they hold of each product.

    One row per row of the product file, other tables matched by exact id: its
    name and initial stock, the number of its offers and Σ fixed cost of their
    suppliers, days and Σ of its demand, Σ safety stock over its forecast, Σ
    cost of its orders, and Σ ending stock of its plan.  Counts and sums are 0
    where a table has no rows of the product.
    """
    tables = Tables(spark, load_csv_tables(spark, csv_dir, out_dir))
    offers = tables.supplier_offers.join(tables.suppliers.select("supplier_id", "fixed_cost"), "supplier_id", "left")
    parts = [
        (offers, {"n_offers": F.count("*"), "fixed_cost": F.sum("fixed_cost")}),
        (tables.demand_history, {"n_days": F.count("*"), "demand": F.sum("demand")}),
        (tables.weekly_forecast, {"safety_stock": F.sum("safety_stock")}),
        (tables.planned_orders, {"spend": F.sum("order_cost")}),
        (tables.planned_stock, {"ending_stock": F.sum("ending_stock")}),
    ]
    result = tables.products.select("product_id", "name", "initial_stock")
    for rows, sums in parts:
        per_product = rows.groupBy("product_id").agg(*(total.alias(name) for name, total in sums.items()))
        result = result.join(per_product, "product_id", "left").withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in sums})
    return result
