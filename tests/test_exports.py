import os

from restock.plans import exports


def test_csv_round_trip_is_exact_on_odd_rows(spark, data_root, tmp_path):
    """Names with quotes, commas, blanks and non-ASCII letters, nulls and
    repeated rows survive the CSV export and read-back unchanged."""
    base = os.path.join(data_root, "odd")
    got = {r["table"]: r for r in exports.csv_export(spark, base, out_dir=str(tmp_path)).collect()}
    assert set(got) == set(exports.EXPORTED)
    for table, r in got.items():
        assert r["n_written"] == r["n_read"], table
        assert r["n_mismatched"] == 0, table
        assert os.path.isdir(r["path"])


def test_lost_rows_are_counted_with_their_copies(spark):
    schema = "a string, b string, n double"
    written = spark.createDataFrame([("x", None, 1.0), ("x", None, 1.0), ("y", "z", None), ("y", "z", None)], schema)
    read = spark.createDataFrame([(None, "x", 1.0), ("x", None, 1.0), ("y", "z", None)], schema)
    assert exports.compare_rows(written, read, written.columns) == (4, 3, 2)
    assert exports.compare_rows(written.limit(0), read, written.columns) == (0, 3, 0)


def test_equal_rows_are_not_shuffled(spark):
    """As many made-up rows on both sides, in another order and partly repeated, with one lost or none."""
    rows = spark.range(5000).selectExpr("id % 4000 id", "if(id % 3 = 0, null, 'name') name")
    other = rows.orderBy("name", "id")
    assert exports.compare_rows(rows, other, rows.columns) == (5000, 5000, 0)
    changed = other.selectExpr("if(id = 3999, -1, id) id", "name")
    assert exports.compare_rows(rows, changed, rows.columns) == (5000, 5000, 1)
