"""Change capture on small hand-made snapshots.

The tea shop's stock lists below are made up for the test: a first delivery
with a mistyped id, a price with too many digits and a tea listed twice, and a
second one in which two articles are gone and one is listed twice.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapshift.operators.changes import current_rows, initial_load, key_pairs, scd2_changes
from snapshift.operators.dedup import dedup_by_key
from snapshift.operators.skew import hot_keys_of, salted_left_join
from snapshift.plans.daily import backfill, prepare_lines
from snapshift.spec import CATALOG_SPEC, Spec

T1 = dt.datetime(2026, 5, 2, 2)
T2 = dt.datetime(2026, 5, 3, 2)
MAX = dt.datetime(9999, 12, 31, 23, 59, 59)
NAMES = CATALOG_SPEC.names

FIRST = [
    "40,oolong,loose leaf,8.50", "41,sencha,,3e1", "42,assam,tin,19", "x9,mint,bag,2.10",
    "43,rooibos,bag,1.2345", "42,assam,tin,18.75", "-7,returns,,0.01",
]
SECOND = ["42,assam,tin,18.75", "44,chai,bag,5", "40,oolong,leaf,9.00", "40,oolong,loose leaf,8.50"]


def lines(spark, texts, day=dt.date(2026, 5, 1), start=0):
    return spark.createDataFrame(
        [(start + i, day, t) for i, t in enumerate(texts)], "line_id bigint, feed_day date, line string"
    )


def good_rows(spark, texts, **kw):
    return prepare_lines(lines(spark, texts, **kw), CATALOG_SPEC).where("good").select("line_id", *NAMES)


def rows(df):
    return Counter((r["id"], r["price"], r["valid_from"], r["valid_to"], r["op"]) for r in df.collect())


def test_first_load_then_second_delivery(spark):
    first = initial_load(good_rows(spark, FIRST), T1, NAMES)
    loaded = [("40", "8.50"), ("41", "3e1"), ("42", "19"), ("42", "18.75"), ("-7", "0.01")]
    assert rows(first) == Counter((i, price, T1, MAX, "I") for i, price in loaded)

    today = dedup_by_key(good_rows(spark, SECOND, start=100), ["id"], ["line_id"])
    changes = scd2_changes(current_rows(first, NAMES), today, ["id"], T2, NAMES)
    opened = [("44", "5", "I"), ("40", "9.00", "U"), ("42", "18.75", "U"), ("41", "3e1", "D"), ("-7", "0.01", "D")]
    want = Counter((i, price, T2, MAX, op) for i, price, op in opened)
    want.update((i, price, T2, T2, "U") for i, price in loaded)  # every earlier row closes
    assert rows(changes) == want

    # The same delivery once more: only current rows re-enter, so rows do not multiply.
    again = scd2_changes(current_rows(changes, NAMES), today, ["id"], dt.datetime(2026, 5, 4, 2), NAMES)
    assert again.count() == 2 * 3


def test_several_previous_rows_of_one_key(spark):
    prev = spark.createDataFrame([("1", "a", "x", "1.00"), ("1", "b", "x", "2.00"), ("9", "z", "z", "9.00")], "id string, prod string, desc string, price string")
    today = spark.createDataFrame([("1", "a", "x", "1.00"), ("2", "n", "n", "3.00")], "id string, prod string, desc string, price string")
    got = Counter((r.id, r.prod, r.op, r.valid_to == MAX) for r in scd2_changes(prev, today, ["id"], T1, NAMES).collect())
    # inserts + 2 x deleted previous rows + matched ids + previous rows of matched ids
    assert sum(got.values()) == 1 + 2 * 1 + 1 + 2
    assert got[("1", "a", "U", True)] == 1 and got[("1", "a", "U", False)] == 1 and got[("1", "b", "U", False)] == 1
    assert got[("9", "z", "D", True)] == 1 and got[("9", "z", "U", False)] == 1 and got[("2", "n", "I", True)] == 1


def test_dedup_is_idempotent_and_ignores_partitioning(spark):
    df = good_rows(spark, SECOND * 3)
    once = dedup_by_key(df, ["id"], ["line_id"])
    twice = dedup_by_key(once, ["id"], ["line_id"])
    spread = dedup_by_key(df.repartition(7), ["id"], ["line_id"])
    want = sorted(map(tuple, once.collect()))
    assert want == sorted(map(tuple, twice.collect())) == sorted(map(tuple, spread.collect()))
    assert dict((r.id, r.price) for r in once.collect())["40"] == "9.00"


def test_composite_keys_do_not_collide(spark):
    spec = Spec.of([("a", "string"), ("b", "string"), ("v", "int")], ["a", "b"])
    prev = spark.createDataFrame([("NW000", "12-A", "1")], "a string, b string, v string")
    today = spark.createDataFrame([("NW000-12", "A", "1")], "a string, b string, v string")
    ops = sorted(r.op for r in scd2_changes(prev, today, spec.keys, T1, spec.names).collect())
    assert ops == ["D", "I", "U"]


def test_key_pairs_is_a_full_outer_join(spark):
    prev = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c")], "id string, v string")
    today = spark.createDataFrame([("1", "x"), ("3", "y")], "id string, v string")
    got = sorted((r.id, r.old.v if r.old else None, r.new.v if r.new else None) for r in key_pairs(prev, today, ["id"], ["v"], ["v"]).collect())
    assert got == [("1", "a", "x"), ("1", "b", "x"), ("2", "c", None), ("3", None, "y")]


def test_backfill_equals_day_by_day(spark):
    days = [dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 3)]
    texts = [FIRST, SECOND, ["40,oolong,leaf,9.00", "77,yerba,bag,4.4", "42,ASSAM,tin,18.75"]]
    all_lines = None
    for k, (d, t) in enumerate(zip(days, texts)):
        part = lines(spark, t, day=d, start=100 * k)
        all_lines = part if all_lines is None else all_lines.unionByName(part)
    v = prepare_lines(all_lines, CATALOG_SPEC).where("good").select("feed_day", "line_id", *NAMES)
    initial = spark.createDataFrame([("41", "sencha", "", "3e1"), ("41", "sencha", "", "2e1"), ("99", "cocoa", "", "1.00")], "id string, prod string, desc string, price string")
    replay = backfill(v, CATALOG_SPEC, initial_previous=initial, days=days)

    prev = initial
    for d in days:
        today = dedup_by_key(v.where(F.col("feed_day") == d).select("line_id", *NAMES), ["id"], ["line_id"])
        t = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(2))
        day_rows = scd2_changes(prev, today, ["id"], t, NAMES)
        got = Counter(tuple(r) for r in replay.where(F.col("run_day") == d).drop("run_day").collect())
        want = Counter(tuple(r) for r in day_rows.select(*NAMES, "valid_from", "valid_to", "op").collect())
        assert got == want, d
        prev = current_rows(day_rows, NAMES)


def test_backfill_from_a_first_load(spark):
    days = [dt.date(2026, 5, 1), dt.date(2026, 5, 2)]
    all_lines = lines(spark, SECOND, day=days[0]).unionByName(lines(spark, ["40,oolong,leaf,9.00", "50,cocoa,tin,1.0"], day=days[1], start=50))
    v = prepare_lines(all_lines, CATALOG_SPEC).where("good").select("feed_day", "line_id", *NAMES)
    replay = backfill(v, CATALOG_SPEC, days=days)
    first = replay.where(F.col("run_day") == days[0])
    assert first.count() == 4 and {r.op for r in first.collect()} == {"I"}
    second = Counter((r.id, r.price, r.op, r.valid_to == MAX) for r in replay.where(F.col("run_day") == days[1]).collect())
    # Both rows of article 40 close; the two articles that are gone are deleted.
    assert second[("40", "9.00", "U", True)] == 1
    assert sum(c for (i, _, op, open_), c in second.items() if i == "40" and not open_) == 2
    assert sum(c for (i, _, op, _o), c in second.items() if op == "D") == 2
    assert second[("50", "1.0", "I", True)] == 1


def test_lines_with_wrong_field_count_get_one_reason(spark):
    v = prepare_lines(lines(spark, ["1,a,b", "x,a,b,1.000", "", '1,a,"b,c",2']), CATALOG_SPEC)
    got = [r.errors for r in v.orderBy("line_id").collect()]
    assert got == [
        ["NO_COLUMN-column count doesnt match"],
        ["id-int DataTypeError", "price-double DataTypeError"],
        ["NO_COLUMN-column count doesnt match"],
        ["NO_COLUMN-column count doesnt match"],
    ]


@pytest.mark.parametrize("bad", ["a", "b"])
def test_unknown_key_raises(bad):
    with pytest.raises(ValueError):
        Spec.of([("id", "int")], [bad])


def test_hot_keys_are_salted_without_changing_the_result(spark):
    # One made-up key holds most previous rows; a tiny budget forces salting.
    prev = spark.createDataFrame(
        [("1", f"p{i}", "d", "1.00") for i in range(40)] + [("2", "x", "d", "2.00"), ("3", "y", "d", "3.00")],
        "id string, prod string, desc string, price string",
    )
    today = spark.createDataFrame([("1", "p0", "d", "1.00"), ("4", "z", "d", "4.00")], "id string, prod string, desc string, price string")
    plain = scd2_changes(prev, today, ["id"], T1, NAMES, hot_rows=10_000)
    salted = scd2_changes(prev, today, ["id"], T1, NAMES, hot_rows=5)
    assert Counter(map(tuple, plain.collect())) == Counter(map(tuple, salted.collect()))
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    pairs_plain = key_pairs(prev, today, ["id"], ["prod"], ["prod"], hot_rows=10_000)
    pairs_salted = key_pairs(prev, today, ["id"], ["prod"], ["prod"], hot_rows=5)
    def norm(df):
        return Counter((r.id, r.old.prod if r.old else None, r.new.prod if r.new else None) for r in df.collect())

    assert norm(pairs_plain) == norm(pairs_salted)


def test_a_hot_key_in_a_small_compressed_file_is_split(spark, workdir):
    """One key in many equal rows: a few kilobytes of Parquet, and still too much for one task."""
    spark.range(300_000).select(F.lit("1").alias("id"), F.lit("p").alias("v")).union(spark.createDataFrame([("2", "q")], "id string, v string")).write.parquet(workdir)
    big = spark.read.parquet(workdir)
    hot = hot_keys_of(big, ["id"], hot_rows=100_000)
    assert [tuple(r) for r in hot.collect()] == [("1", 3)]
    joined = salted_left_join(big, spark.createDataFrame([("1", "x")], "id string, w string"), ["id"], hot)
    assert "_salt" in joined._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.id, r.v, r.w, r["count"]) for r in joined.groupBy("id", "v", "w").count().collect()} == {("1", "p", "x", 300_000), ("2", "q", None, 1)}


def test_every_hot_key_is_found(spark):
    many = spark.range(6000).select((F.col("id") % 1500).alias("id"))
    assert hot_keys_of(many, "id", hot_rows=3).count() == 1500
