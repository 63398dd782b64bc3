"""Boundary values of every field check, the field split and the spec."""

import pytest
from hypothesis import given, settings, strategies as st
from decimal import Decimal

from pyspark.sql import functions as F

from snapshift.functions.checks import (
    is_boolean_word,
    is_int_text,
    is_long_text,
    parses_under,
    passes_digit_rule,
    pattern_shape,
)
from snapshift.functions.fields import field_count, split_fields_quoted
from snapshift.spec import Spec, parse_type_word, pattern_problem


def verdicts(spark, values, check):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return dict(df.select("v", check(F.col("v")).alias("ok")).collect())


INT_PASS = ["0", "+1", "007", "-2147483648", "2147483647"]
INT_FAIL = ["2147483648", "1.0", " 1", "1 ", "3d", "", "١٢", "12d", "+", "-"]


def test_int_check(spark):
    got = verdicts(spark, INT_PASS + INT_FAIL, is_int_text)
    assert all(got[v] for v in INT_PASS)
    assert not any(got[v] for v in INT_FAIL)


def test_long_check(spark):
    good = ["2147483648", "9223372036854775807", "-9223372036854775808", "+5"]
    bad = ["9223372036854775808", "1L", "1.0", "0x1F", " 5", ""]
    got = verdicts(spark, good + bad, is_long_text)
    assert all(got[v] for v in good)
    assert not any(got[v] for v in bad)


DIGIT_PASS = ["12.23", "123456.78", "0.001", "0.012", "0.000", ".5", "5.", "1e3", "1.234e1", "1e400", "1e-400", "12", "12.500e1", "-.57"]
DIGIT_FAIL = ["12.232", "0.123", "1.000", "123e-3", "NaN", " 1", ".", "1e", "", "Infinity", "12,5", "$12", "12 ", "1d"]


def test_digit_rule(spark):
    got = verdicts(spark, DIGIT_PASS + DIGIT_FAIL, passes_digit_rule)
    assert [v for v in DIGIT_PASS if not got[v]] == []
    assert [v for v in DIGIT_FAIL if got[v]] == []


def _rule(text: str) -> bool:
    d = Decimal(text)
    sign, digits, exp = d.as_tuple()
    stripped = "".join(map(str, digits)).lstrip("0")
    precision = max(len(stripped), 1)
    scale = -exp
    return not (precision > 2 and scale > 2)


numbers = st.builds(
    lambda sign, whole, frac, exp: f"{sign}{whole}{'.' + frac if frac is not None else ''}{'e' + str(exp) if exp is not None else ''}",
    st.sampled_from(["", "+", "-"]),
    st.from_regex(r"[0-9]{1,6}", fullmatch=True),
    st.one_of(st.none(), st.from_regex(r"[0-9]{0,5}", fullmatch=True)),
    st.one_of(st.none(), st.integers(-6, 6)),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_digit_rule_agrees_with_decimal(spark, texts):
    got = verdicts(spark, texts, passes_digit_rule)
    for t in texts:
        assert got[t] == _rule(t), t


def test_boolean_words(spark):
    good, bad = ["true", "TRUE", "False", "false"], ["yes", "1", "t", " true", ""]
    got = verdicts(spark, good + bad, is_boolean_word)
    assert all(got[v] for v in good) and not any(got[v] for v in bad)


def test_date_pattern(spark):
    good = ["2016-02-29", "2024-02-29", "1999-12-01"]
    bad = ["2015-02-30", "2015-13-01", "1999-1-1", "1999-12-01x", "2026-5-1", " 1999-12-01", "", "٢٠٢٤-٠٢-٢٩"]
    got = verdicts(spark, good + bad, lambda c: parses_under(c, "yyyy-MM-dd"))
    assert all(got[v] for v in good) and not any(got[v] for v in bad)


def test_timestamp_pattern(spark):
    p = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
    good = ["2026-05-01T04:45:53.674Z", "2026-05-01T18:02:02.296+02:00", "2026-05-01T04:45:53.6Z", "2026-05-01T04:45:53.67-05:30"]
    bad = [
        "2015-34-28T14:38:25.956Z", "2026-05-01T25:02:02.296Z", "2026-05-01 04:45:53.674Z", "2026-05-01T04:45:53Z",
        "2026-05-01T04:45:53.674", "2026-05-01T04:45:53.674z", "2026-05-01T04:45:53.6745Z", "2026-05-01T04:45:53.674+0200",
    ]
    got = verdicts(spark, good + bad, lambda c: parses_under(c, p))
    assert [v for v in good if not got[v]] == [] and [v for v in bad if got[v]] == []


def test_pattern_shape_is_strict():
    assert pattern_shape("yyyy-MM-dd") == r"^[0-9]{4}\-[0-9]{2}\-[0-9]{2}\z"
    assert pattern_shape("yyyy-MM-dd'T'HH") == r"^[0-9]{4}\-[0-9]{2}\-[0-9]{2}T[0-9]{2}\z"


def test_field_count(spark):
    cases = {"1,a,b,2": 4, "1,,,2": 4, "1,a,b,2,,": 4, "1,a,b": 3, "1,a,b,": 3, '1,a,"b,c",2': 5, "": 1, ",,,": 1}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = dict(df.select("line", field_count("line")).collect())
    assert got == cases


def test_quote_aware_split(spark):
    df = spark.createDataFrame([('1,a,"b,c",2',), ('1,"a,b',), ('1,a,b,2,,',)], "line string")
    got = [r[0] for r in df.select(split_fields_quoted("line")).collect()]
    assert got == [["1", "a", '"b,c"', "2"], ["1", '"a,b'], ["1", "a", "b", "2"]]


def test_type_words():
    assert parse_type_word("int").label == "int"
    assert parse_type_word("Int").checked is False  # type words are case-sensitive
    assert parse_type_word("date<yyyy-MM-dd>").kind == "date"
    ts = parse_type_word("date<yyyy-MM-dd'T'HH:mm:ss.SSSXXX>")
    assert (ts.kind, ts.label) == ("timestamp", "date")
    assert parse_type_word("timestamp<yyyy-MM-dd>").kind == "timestamp"
    assert pattern_problem("") and pattern_problem("yyyy'-MM") and pattern_problem("YYYY-ww")
    assert pattern_problem("yyyy-MM-dd") is None


def test_spec_rejects_unknown_key_and_repeats():
    with pytest.raises(ValueError):
        Spec.of([("a", "int")], ["b"])
    with pytest.raises(ValueError):
        Spec.of([("a", "int"), ("a", "string")], ["a"])
    with pytest.raises(ValueError):
        Spec.of([("a", "date<>")], ["a"])


def test_converted_timestamps_do_not_depend_on_the_session_zone(spark):
    import datetime as dt

    from snapshift.functions.convert import convert

    ctype = parse_type_word("date<yyyy-MM-dd'T'HH:mm:ss.SSSXXX>")
    df = spark.createDataFrame([("2026-05-01T18:02:02.296+02:00",), ("2026-03-08T02:30:00.000Z",)], "v string")
    want = [dt.datetime(2026, 5, 1, 16, 2, 2, 296000), dt.datetime(2026, 3, 8, 2, 30)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(convert("v", ctype)).collect()] == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_run_texts_do_not_depend_on_the_session_zone(spark):
    from snapshift.functions.times import format_legacy_time, run_id_column, run_time_column

    df = spark.createDataFrame([("2026-03-07",)], "d string").select(F.col("d").cast("date").alias("d"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            t = run_time_column("d")
            got = df.select(run_id_column(t), format_legacy_time(t)).first()
            assert tuple(got) == ("2026_03_08_02_00_00", "2026-03-08_02:00:00"), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_doubles_as_plain_decimals(spark):
    from snapshift.functions.render import plain_double_text

    values = [0.0, -0.0, 12.0, 12345678.9, 1e-20, -1e21, 1.2345678901234567e-8, 5e-324, 1.7976931348623157e308, 1e7, 0.001, float("nan"), None]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_double_text("v")).collect()]
    assert texts[2:4] == ["12.0", "12345678.9"] and texts[4] == "0.00000000000000000001" and texts[5] == "-1000000000000000000000.0"
    assert texts[-2:] == ["NaN", None]
    for value, text in zip(values[:-2], texts):
        assert float(text) == value and "E" not in text and "." in text


def test_timestamps_in_an_hour_that_the_session_zone_repeats(spark):
    from snapshift.functions.convert import utc_wall_clock
    from pyspark.sql import functions as F

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        texts = ["2025-11-02T09:30:00Z", "2025-11-02T08:30:00Z", "1900-01-01T00:00:00.123Z"]
        found = spark.createDataFrame([(t,) for t in texts], "t string").select(utc_wall_clock(F.col("t").cast("timestamp")).cast("string")).collect()
        assert [r[0] for r in found] == ["2025-11-02 09:30:00", "2025-11-02 08:30:00", "1900-01-01 00:00:00.123"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_quoted_fields_of_a_very_long_line(spark):
    from snapshift.functions.fields import split_fields_quoted

    line = '1,' + '"a,b",' * 50_000 + "\x01c,end,,"
    parts = spark.createDataFrame([(line,)], "line string").select(split_fields_quoted("line")).first()[0]
    assert parts == ["1", *['"a,b"'] * 50_000, "\x01c", "end"]
