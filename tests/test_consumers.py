"""Net changes and prices in force, on small made-up catalogues."""

import datetime as dt

from pyspark.sql import functions as F

from snapshift.plans.consumers import net_changes, priced_sales

DAYS = [dt.date(2026, 5, d) for d in (1, 2, 3, 4)]


def test_net_changes_leave_out_what_was_undone(spark):
    # Values per day; a space is a day without the product.
    products = {"stays": "aaaa", "altered": "aabb", "undone": "abba", "gone": "aa  ", "new": "  aa", "visitor": " ab ", "returned": "a  b", "away": "a a "}
    rows = [(name, d, v) for name, values in products.items() for d, v in zip(DAYS, values) if v != " "]
    found = net_changes(spark.createDataFrame(rows, "id string, feed_day date, v string"), DAYS, ["id"], ["v"]).collect()
    run = lambda day: dt.datetime(2026, 5, day + 1, 2)
    assert {r.id: (r.op, r.v, r.valid_from) for r in found} == {
        "altered": ("U", "b", run(3)), "gone": ("D", "a", run(3)), "new": ("I", "a", run(3)), "returned": ("U", "b", run(4)), "away": ("D", "a", run(4)),
    }


def test_sales_take_the_price_in_force(spark, workdir):
    # Product 7 is missing on the second day; 07 is another product.
    lines = [(1, DAYS[0], "7,mint,bag,2.10"), (2, DAYS[1], "07,mint,bag,9"), (3, DAYS[2], "7,mint,bag,3"), (4, DAYS[2], "7,mint,bag,4")]
    spark.createDataFrame(lines, "line_id bigint, feed_day date, line string").write.parquet(f"{workdir}/catalog_lines.parquet")
    sales = [("7", "2026-05-02 01:59:59"), ("7", "2026-05-02 02:00:00"), ("7", "2026-05-03 01:59:59"), ("7", "2026-05-03 02:00:00"), ("7", "2027-01-01 00:00:00"), (None, "2026-05-02 03:00:00"), ("7", None)]
    sales = spark.createDataFrame(sales, "id string, sold_at string").withColumn("sold_at", F.col("sold_at").cast("timestamp_ntz"))
    found = [(r.id, r.sold_at and str(r.sold_at), r.price) for r in priced_sales(spark, workdir, sales.union(sales)).collect()]
    assert sorted(found, key=str) == sorted(2 * [
        ("7", "2026-05-02 01:59:59", None), ("7", "2026-05-02 02:00:00", 2.1), ("7", "2026-05-03 01:59:59", 2.1), ("7", "2026-05-03 02:00:00", None),
        ("7", "2027-01-01 00:00:00", 3.0), (None, "2026-05-02 03:00:00", None), ("7", None, None),
    ], key=str)
