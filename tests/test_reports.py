"""Reports checked against brute-force computations on the small tables."""

import datetime as dt
from pyspark.sql import functions as F
from collections import Counter, defaultdict

import pytest

from snapshift.plans import catalog, checks, reports, snapshots, typed


@pytest.fixture(scope="module")
def deduped(spark, tables):
    return [r.asDict() for r in catalog.dedup_catalog_day(spark, tables).collect()]


def by_day(deduped):
    days = defaultdict(dict)
    for r in deduped:
        days[r["feed_day"]][r["id"]] = r
    return days


def test_state_as_of_equals_each_days_dedup(spark, tables, deduped):
    got = Counter(tuple(r) for r in catalog.catalog_state_as_of(spark, tables).collect())
    want = Counter((r["feed_day"], r["id"], r["prod"], r["desc"], r["price"]) for r in deduped)
    assert got == want


def test_merged_current_table_equals_last_day(spark, tables, deduped):
    days = by_day(deduped)
    last = max(days)
    got = {r.id: (r.prod, r.desc, r.price, r.updated_at) for r in catalog.merge_changes_into_current(spark, tables).collect()}
    t = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(2))
    assert got == {i: (r["prod"], r["desc"], r["price"], t) for i, r in days[last].items()}


def test_change_counts_follow_the_count_law(spark, tables, deduped):
    days = by_day(deduped)
    order = sorted(days)
    prev_rows = Counter(r.id for r in catalog.previous_current_rows(spark, tables).collect())
    counts = {r.run_day: r for r in catalog.change_counts_by_day(spark, tables).collect()}
    for k, d in enumerate(order):
        before = prev_rows if k == 0 else Counter(days[order[k - 1]].keys())
        today = set(days[d])
        inserts = len(today - set(before))
        deleted_rows = sum(n for i, n in before.items() if i not in today)
        matched = len(today & set(before))
        matched_rows = sum(n for i, n in before.items() if i in today)
        c = counts[d]
        assert (c.inserts, c.deletes, c.open_updates, c.closed_rows) == (inserts, deleted_rows, matched, deleted_rows + matched_rows)
        assert c.rows == inserts + 2 * deleted_rows + matched + matched_rows


def _loose(r):
    return tuple(r[c].strip().lower() for c in ("prod", "desc", "price"))


def test_price_changes_and_cosmetic_changes(spark, tables, deduped):
    days = by_day(deduped)
    order = sorted(days)
    want_price, want_cosmetic = set(), set()
    for a, b in zip(order, order[1:]):
        for i in set(days[a]) & set(days[b]):
            o, n = days[a][i], days[b][i]
            if float(o["price"]) != float(n["price"]):
                want_price.add((b, i))
            if tuple(o[c] for c in ("prod", "desc", "price")) != tuple(n[c] for c in ("prod", "desc", "price")) and _loose(o) == _loose(n):
                want_cosmetic.add((b, i))
    assert {(r.feed_day, r.id) for r in reports.price_changes(spark, tables).collect()} == want_price
    got_cosmetic = {(r.feed_day, r.id) for r in reports.cosmetic_changes(spark, tables).collect()}
    assert got_cosmetic == want_cosmetic


def test_flapping_keys_gaps(spark, tables):
    good = [r for r in catalog.validate_catalog_lines(spark, tables).collect() if r.good]
    present = defaultdict(set)
    for r in good:
        present[r.line.split(",")[0]].add(r.feed_day)
    all_days = sorted({r.feed_day for r in catalog.validate_catalog_lines(spark, tables).collect()})
    want = {}
    for i, ds in present.items():
        idx = sorted(all_days.index(d) for d in ds)
        gaps = sum(1 for a, b in zip(idx, idx[1:]) if b - a > 1)
        if gaps:
            want[i] = gaps
    got = {r.id: r.gaps for r in reports.flapping_keys(spark, tables).collect()}
    assert got == want


def test_scd2_history_versions(spark, tables, deduped):
    days = by_day(deduped)
    hist = [r.asDict() for r in catalog.scd2_history_table(spark, tables).collect()]
    current = {(r["id"], r["prod"], r["desc"], r["price"]) for r in hist if r["is_current"]}
    last = max(days)
    assert current == {(i, r["prod"], r["desc"], r["price"]) for i, r in days[last].items()}
    for r in hist:
        assert r["valid_from"] < r["valid_to"] or r["valid_from"] == r["valid_to"]


def test_approximations_are_within_their_bounds(spark, tables, deduped):
    good = [r for r in catalog.validate_catalog_lines(spark, tables).collect() if r.good]
    exact = Counter()
    seen = defaultdict(set)
    for r in good:
        seen[r.feed_day].add(r.line.split(",")[0])
    for d, ids in seen.items():
        exact[d] = len(ids)
    for r in reports.approx_distinct_ids_per_day(spark, tables).collect():
        assert abs(r.distinct_ids - exact[r.feed_day]) <= 0.05 * exact[r.feed_day]

    prices = defaultdict(list)
    for r in deduped:
        prices[r["feed_day"]].append(float(r["price"]))
    for r in reports.approx_price_quantiles(spark, tables).collect():
        ps = sorted(prices[r.feed_day])
        n = len(ps)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, p in enumerate(ps, start=1) if p == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1

    lines = [r.line for r in catalog.validate_catalog_lines(spark, tables).collect()]
    n = len(lines)
    counts = Counter(line.split(",")[0] for line in lines)
    got = {r.id: r.lines for r in reports.approx_heavy_keys(spark, tables).collect()}
    assert {k for k, c in counts.items() if c > 0.011 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(c - counts[k]) <= 0.001 * n for k, c in got.items())


def test_sample_is_repeatable_and_near_one_percent(spark, tables):
    a = sorted(r.line_id for r in reports.sample_quarantine_for_review(spark, tables).collect())
    b = sorted(r.line_id for r in reports.sample_quarantine_for_review(spark, tables).collect())
    total = sum(1 for r in catalog.validate_catalog_lines(spark, tables).collect() if not r.good)
    assert a == b
    assert abs(len(a) - 0.01 * total) <= 4 * (0.01 * 0.99 * total) ** 0.5 + 1


def test_typed_conversion_and_overflow(spark, tables):
    cast = typed.cast_typed_columns(spark, tables)
    over = {r.line_id for r in typed.cast_overflow_quarantine(spark, tables).collect()}
    valid = {r.line_id for r in checks.validate_typed_lines(spark, tables).collect() if r.good}
    assert {r.line_id for r in cast.collect()} == valid - over
    assert dict(cast.dtypes)["prod2"] == "decimal(38,18)" and dict(cast.dtypes)["timestamp"] == "timestamp_ntz"


def test_spec_driven_validation_matches_the_catalogue_validation(spark, tables):
    spec_rows = {r.line_id: list(r.errors) for r in checks.spec_driven_validation(spark, tables).collect() if r.feed == "catalog"}
    plain = {r.line_id: list(r.errors) for r in catalog.validate_catalog_lines(spark, tables).collect()}
    assert spec_rows == plain


def test_snapshot_schema_check_reports_each_declared_column(spark, tables):
    rows = {r.column_name: (r.found_type, r.ok) for r in snapshots.snapshot_schema_check(spark, tables).collect()}
    assert rows == {"id": ("int", True), "prod": ("string", True), "desc": ("string", True), "price": ("double", True)}


def test_snapshot_quarantine_lines_parse_back(spark, tables):
    import json
    import math

    for r in snapshots.quarantine_json_lines(spark, tables).collect():
        obj = json.loads(r.line)
        assert ("id" not in obj or obj["id"] is None) or (obj.get("price") is None or not math.isfinite(float(obj["price"])))


def test_scd2_history_equals_a_day_by_day_simulation(spark, tables, deduped):
    from snapshift.sources.changes import latest_run, parse_change_lines
    from snapshift.sources.lines import read_table

    changes = latest_run(parse_change_lines(read_table(spark, tables, "change_lines"))).collect()
    max_ts = dt.datetime(9999, 12, 31, 23, 59, 59)
    open_versions = {}
    for r in changes:
        if r.valid_to == max_ts and r.op != "D":
            key = (r.id, r.prod, r.desc, r.price)
            open_versions[key] = min(open_versions.get(key, r.valid_from), r.valid_from)
    closed = []
    days = by_day(deduped)
    for d in sorted(days):
        t = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(2))
        today = {i: (r["prod"], r["desc"], r["price"]) for i, r in days[d].items()}
        for key in list(open_versions):
            if today.get(key[0]) != key[1:]:
                closed.append((*key, open_versions.pop(key), t))
        for i, vals in today.items():
            if (i, *vals) not in open_versions:
                open_versions[(i, *vals)] = t
    want = Counter(closed + [(*k, start, max_ts) for k, start in open_versions.items()])
    got = Counter(
        (r.id, r.prod, r.desc, r.price, r.valid_from, r.valid_to) for r in catalog.scd2_history_table(spark, tables).collect()
    )
    assert got == want


def _quoted_fields(line: str) -> list[str]:
    if line.count('"') % 2 == 0:
        line = line.rstrip(",")
    fields, cur, inside = [], "", False
    for ch in line:
        if ch == '"':
            inside = not inside
        if ch == "," and not inside:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    return fields + [cur]


def test_quote_aware_validation_equals_a_plain_parser(spark, tables):
    import re
    from decimal import Decimal

    def int_ok(v):
        return bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -(2**31) <= int(v) < 2**31

    def digit_ok(v):
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            return False
        _, digits, exp = Decimal(v).as_tuple()
        precision = max(len("".join(map(str, digits)).lstrip("0")), 1)
        return not (precision > 2 and -exp > 2)

    want = {}
    for r in catalog.catalog_lines(spark, tables).collect():
        f = _quoted_fields(r.line)
        if len(f) != 4:
            want[r.line_id] = ["NO_COLUMN-column count doesnt match"]
        else:
            want[r.line_id] = [m for ok, m in ((int_ok(f[0]), "id-int DataTypeError"), (digit_ok(f[3]), "price-double DataTypeError")) if not ok]
    got = {r.line_id: list(r.errors) for r in reports.quote_aware_validation(spark, tables).collect()}
    assert got == want


def test_volume_anomalies_flag_the_odd_day(spark):
    from snapshift.plans.reports import volume_anomalies

    # Made-up daily volumes: one feed with a day ten times its usual size and a
    # day with a sudden bad share; another feed steady throughout.
    rows = [("a", dt.date(2026, 5, d), 1000 + d, 0.02) for d in range(1, 10)]
    rows += [("a", dt.date(2026, 5, 10), 10000, 0.02), ("a", dt.date(2026, 5, 11), 1005, 0.40)]
    rows += [("b", dt.date(2026, 5, d), 500, 0.10) for d in range(1, 12)]
    daily = spark.createDataFrame(rows, "feed string, feed_day date, lines bigint, bad_share double")
    flagged = {(r.feed, r.feed_day.day) for r in volume_anomalies(daily).collect() if r.anomaly}
    assert flagged == {("a", 10), ("a", 11)}


def test_quarantine_json_parses_back_to_the_row(spark, tables):
    import json
    import math

    rows = {(r.file_name, r.row_no): r for r in spark.read.parquet(f"{tables}/catalog_snapshots.parquet").collect()}
    bad = snapshots.quarantine_json_lines(spark, tables).collect()
    assert bad
    for q in bad:
        src = rows[(q.file_name, q.row_no)]
        obj = json.loads(q.line)
        for c in ("id", "prod", "desc"):
            assert obj.get(c) == src[c]
        p = obj.get("price")
        assert (p is None and src.price is None) or (math.isnan(p) and math.isnan(src.price)) or p == src.price


def test_a_missing_day_has_no_pairs(spark):
    from snapshift.plans.reports import consecutive_day_pairs

    today = spark.createDataFrame([("2026-05-01", "1", "a"), ("2026-05-02", "1", "b"), ("2026-05-04", "1", "c")], "d string, id string, v string")
    pairs = consecutive_day_pairs(today.withColumn("feed_day", F.col("d").cast("date")), "id", ["v"]).collect()
    assert [(str(r.feed_day), r.old_v, r.new_v) for r in pairs] == [("2026-05-02", "a", "b")]


def test_drafted_types(spark):
    from snapshift.plans.checks import drafted_types

    lines = ["true,7,2026-05-01,x,5000000000,1.25"] * 30 + ["false,8,2026-05-02,,1,2"] + ["short,line"] * 20 + [""]
    draft = drafted_types(spark.createDataFrame([(line,) for line in lines], "line string")).orderBy("position").collect()
    assert [r.type_word for r in draft] == ["boolean", "int", "date<yyyy-MM-dd>", "string", "long", "decimal"]
    assert {r.share for r in draft} == {1.0}


def test_fresh_deployment_joins_the_replay_from_the_third_day(spark, tables):
    from collections import Counter

    from snapshift.plans import snapshots

    fresh, replay = snapshots.snapshot_first_load_then_daily(spark, tables), snapshots.snapshot_replay_all_days(spark, tables)
    later = F.col("run_day") >= "2026-05-03"
    assert Counter(map(str, fresh.where(later).collect())) == Counter(map(str, replay.where(later).collect()))
    assert {r.op for r in fresh.where("run_day = '2026-05-01'").collect()} == {"I"}


def test_letters_fold_whatever_their_case(spark):
    pairs = [("\u00b5", "\u03bc"), ("\u1e9e", "\u00df"), ("\u03a3", "\u03c2"), ("K", "\u212a"), ("\U00010400", "\U00010428"), ("\u13a0", "\uab70"), (" A\u00a0", "a"), ("\u0130", "i"), ("ss", "\u00df")]
    found = spark.createDataFrame(pairs, "a string, b string").select(reports._loose("a") == reports._loose("b")).collect()
    assert [r[0] for r in found] == [True] * 7 + [False] * 2
