"""Data-quality and change reports over the feeds.

Reports read the feed tables and reuse the job's own validation and
deduplication, so a report always agrees with what the daily load did.
Every aggregation is a keyed ``groupBy`` with partial (map-side)
aggregation, so a hot key is collapsed before it is shuffled.  Day-to-day
comparisons join each day's rows with the previous feed day's, relabelled by
a small literal map of the feed days.
"""

from __future__ import annotations

import sys

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.checks import check_for
from ..functions.fields import field, first_field, split_fields
from ..operators.keys import with_business_key
from ..operators.validate import once, quarantine_record, validate_lines
from ..sources.lines import read_table
from ..spec import CATALOG_SPEC, TYPED_SPEC, spec_from_table
from .catalog import catalog_lines, dedup_catalog, validated_catalog
from .checks import FEEDS, spec_validation

# ------------------------------------------------------------------ helpers


def _feed_days(df: DataFrame, col: str = "feed_day") -> list[dt.date]:
    return [r[0] for r in df.select(col).distinct().orderBy(col).collect()]


def consecutive_day_pairs(today: DataFrame, key: str, columns, day: str = "feed_day") -> DataFrame:
    """Each key's row on a day next to its row on the calendar day before; a missing day has no pairs."""
    old = today.select(F.date_add(day, 1).alias(day), key, *[F.col(c).alias("old_" + c) for c in columns])
    new = today.select(day, key, *[F.col(c).alias("new_" + c) for c in columns])
    return old.join(new, [day, key])


def catalog_quarantine(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("good")).select(
        "line_id", "feed_day", "line", "errors", quarantine_record(F.col("line"), F.col("errors")).alias("record")
    )


# --------------------------------------------------------------- quality


def quarantine_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected catalogue lines per feed day and reason."""
    v = validated_catalog(catalog_lines(spark, tables))
    return (
        v.where(~F.col("good"))
        .select("feed_day", F.explode("errors").alias("reason"))
        .groupBy("feed_day", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def daily_quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed and day: lines, good and bad lines, bad share, distinct good keys."""
    v = spec_validation(spark, tables)
    return (
        v.groupBy("feed", "feed_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("good").alias("good_lines"),
            F.count_if(~F.col("good")).alias("bad_lines"),
            F.count_distinct(F.when(F.col("good"), F.col("key"))).alias("distinct_keys"),
        )
        .withColumn("bad_share", F.col("bad_lines") / F.col("lines"))
        .select("feed", "feed_day", "lines", "good_lines", "bad_lines", "bad_share", "distinct_keys")
    )


def duplicate_key_report(spark: SparkSession, tables: str) -> DataFrame:
    """Ids delivered more than once on a day among good lines."""
    good = validated_catalog(catalog_lines(spark, tables)).where("good")
    return (
        good.groupBy("feed_day", "id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("prod", "desc", "price").alias("versions"),
            F.min("line_id").alias("kept_line_id"),
        )
        .where(F.col("lines") >= 2)
    )


def top_keys_by_lines(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` ids with the most good lines over all days (ties by id text)."""
    good = validated_catalog(catalog_lines(spark, tables)).where("good")
    top = good.groupBy("id").agg(F.count(F.lit(1)).alias("lines")).orderBy(F.desc("lines"), "id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), "id"))
    return top.select(rank.alias("rank"), "id", "lines")


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files delivered more than once, and the surplus lines their copies added."""
    frames = []
    for feed, table in FEEDS.items():
        lines = read_table(spark, tables, table)
        per_line = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n"), F.min("feed_day").alias("feed_day"))
        frames.append(
            per_line.groupBy("file_name")
            .agg(
                F.min("feed_day").alias("feed_day"),
                F.max("n").alias("copies"),
                (F.sum("n") - F.count(F.lit(1))).alias("surplus_lines"),
            )
            .where(F.col("copies") > 1)
            .select(F.lit(feed).alias("feed"), "file_name", "feed_day", "copies", "surplus_lines")
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def delivery_deadline(day) -> F.Column:
    """Lines of feed day D are due by D + 2 days at 00:00."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_add(day, 2).cast("timestamp_ntz")


def late_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files with lines that arrived after their feed day's deadline."""
    frames = []
    for feed, table in FEEDS.items():
        lines = read_table(spark, tables, table)
        late = F.coalesce(F.col("received_at") > delivery_deadline("feed_day"), F.lit(False))
        frames.append(
            lines.groupBy("file_name")
            .agg(
                F.min("feed_day").alias("feed_day"),
                F.count_if(late).alias("late_lines"),
                F.min(F.when(late, F.col("received_at"))).alias("first_late_at"),
            )
            .where(F.col("late_lines") > 0)
            .select(F.lit(feed).alias("feed"), "file_name", "feed_day", "late_lines", "first_late_at")
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


# --------------------------------------------------------- catalogue keys


def price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Ids whose price changed in value from one feed day to the next."""
    lines = catalog_lines(spark, tables)
    today = dedup_catalog(validated_catalog(lines))
    pairs = consecutive_day_pairs(today, "id", ["price"])
    old, new = F.col("old_price").cast("double"), F.col("new_price").cast("double")
    pct = F.when(old == 0, None).otherwise((new - old) / old * 100)
    return pairs.where(old != new).select("feed_day", "id", "old_price", "new_price", pct.alias("pct_change"))


def flapping_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Ids absent on some feed day between two days they are present."""
    lines = catalog_lines(spark, tables)
    days = _feed_days(lines)
    index = F.create_map(*[x for i, d in enumerate(days) for x in (F.lit(d), F.lit(i))])
    present = (
        validated_catalog(lines).where("good").select("id", "feed_day").distinct()
        .withColumn("d", F.element_at(index, F.col("feed_day")))
    )
    w = Window.partitionBy("id").orderBy("d")
    gap = F.coalesce((F.col("d") - F.lag("d").over(w) > 1).cast("int"), F.lit(0))
    per_id = present.withColumn("_gap", gap).groupBy("id").agg(
        F.min("feed_day").alias("first_day"),
        F.max("feed_day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_present"),
        F.sum("_gap").cast("int").alias("gaps"),
    )
    return per_id.where(F.col("gaps") > 0)


def numeric_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Integer values written as several id texts (007, +7, 7) among good lines."""
    good = validated_catalog(catalog_lines(spark, tables)).where("good")
    return (
        good.groupBy(F.col("id").cast("int").alias("value"))
        .agg(F.array_sort(F.collect_set("id")).alias("texts"), F.count(F.lit(1)).alias("lines"))
        .where(F.size("texts") > 1)
    )


def simple_case_folding() -> dict[str, str]:
    """Every letter that Unicode's simple case folding replaces, with the letter it becomes."""
    # Letters with a plain fold beside one to several letters, which Python's folding prefers.
    folds = {"\u1fd3": "\u0390", "\u1fe3": "\u03b0", "\ufb05": "\ufb06"}
    for letter in map(chr, range(sys.maxunicode + 1)):
        folded = letter.casefold() if len(letter.casefold()) == 1 else letter.lower()
        if len(folded) == 1 and folded != letter:
            folds[letter] = folded
    return folds


def _loose(c: str) -> F.Column:
    """Text with surrounding white space cut and letters folded, so that case makes no difference."""
    folds = simple_case_folding()
    return F.translate(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""), "".join(folds), "".join(folds.values()))


def cosmetic_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Day-to-day updates that differ only in letter case or surrounding white space."""
    lines = catalog_lines(spark, tables)
    today = dedup_catalog(validated_catalog(lines))
    cols = ["prod", "desc", "price"]
    pairs = consecutive_day_pairs(today, "id", cols)
    differ = F.lit(False)
    same_loosely = F.lit(True)
    for c in cols:
        differ = differ | (F.col("old_" + c) != F.col("new_" + c))
        same_loosely = same_loosely & (_loose("old_" + c) == _loose("new_" + c))
    # Only pairs that differ are folded; as a plain condition the folded texts would become join keys of every row.
    return once(pairs.where(differ), _cosmetic=same_loosely).where("_cosmetic").select(
        "feed_day", "id", "old_prod", "new_prod", "old_desc", "new_desc"
    )


def key_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    """Each id's first and last feed day, days present and latest values."""
    today = dedup_catalog(validated_catalog(catalog_lines(spark, tables)))
    per_id = today.groupBy("id").agg(
        F.min("feed_day").alias("first_day"),
        F.max("feed_day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_present"),
        F.max_by(F.struct("prod", "desc", "price"), "feed_day").alias("last"),
    )
    return per_id.select(
        "id", "first_day", "last_day", "days_present",
        F.col("last.prod").alias("last_prod"), F.col("last.desc").alias("last_desc"), F.col("last.price").alias("last_price"),
    )


def invalid_value_profile(spark: SparkSession, tables: str, top: int = 3) -> DataFrame:
    """Per checked typed-feed column: failures, distinct bad texts, the most frequent ones."""
    lines = read_table(spark, tables, "typed_lines").withColumn("fields", split_fields("line"))
    lines = lines.where(F.size("fields") == TYPED_SPEC.width)
    checked = [(i, n, t) for i, (n, t) in enumerate(TYPED_SPEC.types()) if t.checked]
    failing = F.array_compact(
        F.array(
            *[
                F.when(~check_for(t)(field(F.col("fields"), i)), F.struct(F.lit(n).alias("column_name"), field(F.col("fields"), i).alias("value")))
                for i, n, t in checked
            ]
        )
    )
    counts = (
        lines.select(F.inline(failing))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("n").alias("failures"), F.count(F.lit(1)).alias("distinct_values")
    )
    # Filtering right after row_number lets Spark keep only `top` rows per
    # column in each map task before the shuffle, however many values fail.
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("n"), "value"))
    leaders = counts.withColumn("_rank", rank).where(F.col("_rank") <= top).groupBy("column_name").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "value"))).alias("_top")
    )
    profile = totals.join(leaders, "column_name", "left")
    columns = spark.createDataFrame([(n,) for _, n, _ in checked], "column_name string")
    return columns.join(profile, "column_name", "left").select(
        "column_name",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.coalesce(F.transform("_top", lambda s: s["value"]), F.array().cast("array<string>")).alias("top_values"),
    )


def composite_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct stock keys whose dash-joined text equals another key's."""
    spec = spec_from_table(read_table(spark, tables, "column_specs"), "stock")
    v = validate_lines(read_table(spark, tables, "stock_lines"), spec).where("good")
    i, j = spec.names.index(spec.keys[0]), spec.names.index(spec.keys[1])
    pairs = v.select(field(F.col("fields"), i).alias("store_code"), field(F.col("fields"), j).alias("sku")).distinct()
    pairs = with_business_key(pairs, spec.keys, "joined")
    clash = pairs.groupBy("joined").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("joined")
    return pairs.join(clash, "joined").select("joined", "store_code", "sku")


def quote_aware_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue verdicts when commas inside double quotes belong to the field."""
    v = validate_lines(catalog_lines(spark, tables), CATALOG_SPEC, quote_aware=True)
    return v.select("line_id", "good", "errors")


# --------------------------------------------------------- approximations


def approx_distinct_ids_per_day(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct good ids per feed day (HyperLogLog++)."""
    good = validated_catalog(catalog_lines(spark, tables)).where("good")
    return good.groupBy("feed_day").agg(F.approx_count_distinct("id", rsd).alias("distinct_ids"))


def approx_price_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile price per feed day, from a quantile sketch."""
    today = dedup_catalog(validated_catalog(catalog_lines(spark, tables)))
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return today.groupBy("feed_day").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "feed_day", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_heavy_keys(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """First fields carrying more than ``share`` of all lines, good or bad.

    Counts are exact partial aggregates (map-side combined, so a hot key
    costs one row per task), well inside the allowed error.  The total is one
    scalar read first; the threshold is then a literal.
    """
    lines = catalog_lines(spark, tables).select(first_field("line").alias("id"))
    total = lines.count()
    counts = lines.groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") > F.lit(total * share))


def sample_quarantine_for_review(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable random sample of quarantine records, each kept with ``fraction``.

    The draw hashes ``line_id`` with the seed, so it does not depend on
    partitioning and survives recomputation after a lost executor.
    """
    q = catalog_quarantine(validated_catalog(catalog_lines(spark, tables)))
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("line_id"), F.lit(seed)), F.lit(buckets))
    return q.where(draw < F.lit(int(round(fraction * buckets))))


def feed_volume_anomalies(spark: SparkSession, tables: str, threshold: float = 3.5) -> DataFrame:
    """Days whose volume or bad-line share deviates from the feed's norm.

    The norm is the feed's median over its days, the spread its median
    absolute deviation; a day is flagged when its robust z-score exceeds
    ``threshold`` for either measure.
    """
    v = spec_validation(spark, tables)
    daily = v.groupBy("feed", "feed_day").agg(
        F.count(F.lit(1)).alias("lines"), (F.count_if(~F.col("good")) / F.count(F.lit(1))).alias("bad_share")
    )
    return volume_anomalies(daily, threshold)


def volume_anomalies(daily: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score ``feed, feed_day, lines, bad_share`` rows against each feed's norm.

    Robust z-scores: distance from the feed's median over its median absolute
    deviation (scaled by 1.4826, floored at 1% of the median so a perfectly
    steady feed does not flag noise).  One row per input row.
    """
    med = daily.groupBy("feed").agg(
        F.percentile_approx("lines", 0.5).alias("median_lines"), F.percentile_approx("bad_share", 0.5).alias("median_bad_share")
    )
    dev = daily.join(med, "feed").withColumns(
        {"_dl": F.abs(F.col("lines") - F.col("median_lines")), "_db": F.abs(F.col("bad_share") - F.col("median_bad_share"))}
    )
    mad = dev.groupBy("feed").agg(F.percentile_approx("_dl", 0.5).alias("_mad_l"), F.percentile_approx("_db", 0.5).alias("_mad_b"))

    def score(diff, spread, centre):
        floor = F.greatest(F.col(spread) * 1.4826, F.abs(F.col(centre)) * 0.01, F.lit(1e-9))
        return F.col(diff) / floor

    out = dev.join(mad, "feed").withColumns(
        {
            "lines_score": score("_dl", "_mad_l", "median_lines"),
            "bad_share_score": score("_db", "_mad_b", "median_bad_share"),
        }
    )
    return out.select(
        "feed", "feed_day", "lines", "bad_share", "median_lines", "median_bad_share", "lines_score", "bad_share_score",
        ((F.col("lines_score") > threshold) | (F.col("bad_share_score") > threshold)).alias("anomaly"),
    )


def file_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """A scorecard per delivered file of the three text feeds.

    Per feed and file: its feed day, lines, rejected lines and their share,
    header lines, lines received after the delivery deadline, the number of
    copies delivered, and the most frequent rejection reason (ties by
    reason text).  Traces a bad day back to the file that caused it.
    """
    from .checks import feed_specs

    specs = feed_specs(spark, tables)
    frames = []
    for feed, table in FEEDS.items():
        lines = read_table(spark, tables, table)
        v = validate_lines(lines, specs[feed])
        late = F.coalesce(F.col("received_at") > delivery_deadline("feed_day"), F.lit(False))
        header = F.col("line") == F.lit(specs[feed].header())
        per_file = v.groupBy("file_name").agg(
            F.min("feed_day").alias("feed_day"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~F.col("good")).alias("bad_lines"),
            F.count_if(header).alias("header_lines"),
            F.count_if(late).alias("late_lines"),
        )
        copies = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n")).groupBy("file_name").agg(
            F.max("n").alias("copies")
        )
        reasons = (
            v.where(~F.col("good"))
            .select("file_name", F.explode("errors").alias("reason"))
            .groupBy("file_name", "reason")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        top = reasons.withColumn(
            "_rank", F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("n"), "reason"))
        ).where("_rank = 1").select("file_name", F.col("reason").alias("top_reason"))
        frames.append(
            per_file.join(copies, "file_name").join(top, "file_name", "left").select(
                F.lit(feed).alias("feed"), "file_name", "feed_day", "lines", "bad_lines",
                (F.col("bad_lines") / F.col("lines")).alias("bad_share"),
                "header_lines", "late_lines", "copies", "top_reason",
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
