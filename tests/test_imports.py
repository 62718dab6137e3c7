import datetime as dt

import pytest

from restock.plans import imports, ingest
from restock.plans.inputs import Inputs
from restock.sources.tables import read_csv_table, write_csv_table

NAMES = ['Laptop 15""', "two\nlines", "win\r\nlines", " blanks ", "a,b", '"quoted"', "Señal Öl 水", "#no comment", "\\", "x\\", None]


def test_names_come_back_unchanged(spark, tmp_path):
    rows = [(f"P{i}", name, None, 1.5, None, 1e-7, 12345678.9, 7, None) for i, name in enumerate(NAMES)]
    from restock.sources.tables import SCHEMAS
    write_csv_table(spark.createDataFrame(rows, SCHEMAS["products"]).coalesce(1), str(tmp_path / "p"))
    back = read_csv_table(spark, str(tmp_path / "p"), "products")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def write_files(folder):
    """Seven small files made up for the test, in the style of a spreadsheet."""
    files = {
        "products.csv": 'name,Product_ID,category,unit_value,holding_cost,stockout_penalty,unit_volume,initial_stock,'
                        'lead_time_weeks\n"Cable ""5 m"",\nblack",P1,industrial,2.5,0.1,9,0.01,12.0,2\n,P2,consumables,1,,3,0.2,,\n',
        "suppliers.csv": "supplier_id,name,fixed_cost,min_order_euros,base_lead_time\nS0,Nørd,150.0,500.0,1\nS1,B,80,100,2\n",
        "supplier_products.csv": "product_id,supplier_id,buy_cost,var_logistics_cost,MOQ,lead_time_weeks\n"
                                 "P1,S0,2,0.1,5,1\nP1,S1,2.1,0.1,5,3\n",
        "historical_demand.csv": "date,product_id,demand\n2025-01-01,P1,3\n2025-01-02,P1,4\n2025-01-03,P1,0\n",
        "forecast_output.csv": "product_id,period_t,demand_hat,sigma,safety_stock\nP1,1,10,1,2.5\nP1,2,10,1,2.5\n",
        "purchase_plan.csv": "product_id,supplier_id,period_t,units,buy_cost_per_unit,var_cost_per_unit,order_cost\n"
                             "P1,S0,1,10.5,2,0.1,22.05\n",
        "stock_plan.csv": "product_id,period_t,ending_stock,stockout\nP1,1,3.5,0.0\n",
    }
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8", newline="")


def test_import_of_spreadsheet_files(spark, tmp_path):
    write_files(tmp_path)
    rows = {r.product_id: tuple(r)[1:] for r in imports.csv_import(spark, str(tmp_path)).collect()}
    assert rows == {"P1": ('Cable "5 m",\nblack', 12, 2, 230.0, 3, 7, 5.0, 22.05, 3.5),
                    "P2": (None, None, 0, 0.0, 0, 0, 0.0, 0.0, 0.0)}


def test_jobs_run_on_imported_files(spark, tmp_path):
    write_files(tmp_path)
    base = imports.load_csv_tables(spark, str(tmp_path))
    daily = Inputs(spark, base).daily.orderBy("date").collect()
    assert [(r.date, r.demand) for r in daily] == [(dt.date(2025, 1, d), n) for d, n in ((1, 3), (2, 4), (3, 0))]
    assert {tuple(r)[:2] for r in ingest.product_lead_time(spark, base).collect()} == {("P1", 3), ("P2", 1)}


def test_wrong_files_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("product_id,period_t,ending_stock\nP1,1,2\n")
    with pytest.raises(ValueError, match="stockout"):
        read_csv_table(spark, str(tmp_path / "a.csv"), "planned_stock")
    (tmp_path / "b.csv").write_text("product_id,period_t,ending_stock,stockout\nP1,1,many,0\n")
    with pytest.raises(Exception, match="many"):
        read_csv_table(spark, str(tmp_path / "b.csv"), "planned_stock").collect()
