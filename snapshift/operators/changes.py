"""Slowly-changing-dimension (type 2) change rows.

Given the *previous* current rows and *today's* rows (one per key), each run
emits, with T its run time and MAX the open end ``9999-12-31 23:59:59``:

======================  ===========  ===========  ===========  ====
case                    values from  valid_from   valid_to     op
======================  ===========  ===========  ===========  ====
first load              today        T            MAX          I
key only today          today        T            MAX          I
key only before         each old     T            MAX          D
                        each old     T            T            U
key on both sides       today        T            MAX          U    (once per key)
                        each old     T            T            U
======================  ===========  ===========  ===========  ====

Values are never compared: an unchanged key still gets its two ``U`` rows,
and a key whose lines were all rejected today counts as absent and is deleted.
With K keys inserted, D previous rows of deleted keys, M matched keys and P
previous rows of matched keys the run emits ``K + 2D + M + P`` rows.

The plan never runs a full outer join.  The previous side may hold many rows
for one key (the placeholder id does), and Spark cannot split a skewed
partition of a full outer join.  Instead:

* today's rows are left-joined to the *distinct* previous keys (a hash
  aggregate that collapses a hot key map-side) and become the I/U open rows;
* previous rows are left-joined to today's keys (unique per key) and become
  the closed and tombstone rows.  Keys with more previous rows than one task
  should take are found from per-key counts and salted (see
  ``operators.skew``), so a hot key is spread over several tasks.

Both joins are keyed equi-joins; nothing is broadcast but the bounded list of
hot keys, unless adaptive execution measures a side small enough at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.times import as_time, open_end
from .skew import DEFAULT_HOT_ROWS, hot_keys_of, salted_left_join

AUDIT = ["valid_from", "valid_to", "op"]


def _list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def initial_load(good: DataFrame, as_of, columns=None) -> DataFrame:
    """First load: every row is an insert, with no deduplication."""
    columns = list(columns) if columns is not None else good.columns
    return good.select(*columns, as_time(as_of).alias("valid_from"), open_end().alias("valid_to"), F.lit("I").alias("op"))


def scd2_changes(previous: DataFrame, today: DataFrame, keys, as_of, columns, by=(), hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """All change rows of one run (or of one run per ``by`` group).

    ``previous`` holds the earlier current rows (several per key allowed);
    ``today`` must hold at most one row per key, see ``dedup_by_key``.  Keys are
    compared with plain equality, so key columns must be non-NULL, which
    validation guarantees.  ``as_of`` is the run time, a value or a Column
    computed from the ``by`` columns (for a backfill of many runs at once).
    Finding hot keys reads one small aggregate, so this runs a short job.
    """
    keys, by, columns = _list(keys), _list(by), _list(columns)
    k = [*by, *keys]
    t = as_time(as_of)
    hot = hot_keys_of(previous, k, hot_rows)
    prev_keys = previous.select(*k).distinct().withColumn("_before", F.lit(True))
    today_keys = today.select(*k).withColumn("_today", F.lit(True))

    opens = today.join(prev_keys, k, "left").select(
        *by,
        *columns,
        t.alias("valid_from"),
        open_end().alias("valid_to"),
        F.when(F.col("_before"), F.lit("U")).otherwise(F.lit("I")).alias("op"),
    )

    def row(valid_to: Column, op: str) -> Column:
        return F.struct(*[F.col(c) for c in by + columns], t.alias("valid_from"), valid_to.alias("valid_to"), F.lit(op).alias("op"))

    closed, tombstone = row(t, "U"), row(open_end(), "D")
    olds = salted_left_join(previous, today_keys, k, hot).select(
        F.inline(F.when(F.col("_today"), F.array(closed)).otherwise(F.array(tombstone, closed)))
    )
    return opens.unionByName(olds)


def key_pairs(previous: DataFrame, today: DataFrame, keys, old_columns, new_columns, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Full outer pairing by key: ``keys, old struct, new struct``.

    One row per matching (previous, today) pair, plus one per unmatched row of
    either side; the missing side is a NULL struct.  Built as a left join plus
    an anti join against the distinct previous keys, so a key with many
    previous rows never lands in one unsplittable join partition.
    """
    keys, old_columns, new_columns = _list(keys), _list(old_columns), _list(new_columns)
    old = previous.select(*keys, F.struct(*old_columns).alias("old"))
    new = today.select(*keys, F.struct(*new_columns).alias("new"))
    matched_or_old = salted_left_join(old, new, keys, hot_keys_of(previous, keys, hot_rows))
    only_new = new.join(previous.select(*keys).distinct(), keys, "left_anti").select(
        *keys, F.lit(None).cast(old.schema["old"].dataType).alias("old"), "new"
    )
    return matched_or_old.unionByName(only_new)


def current_rows(changes: DataFrame, columns) -> DataFrame:
    """The rows a change output leaves current: open and not a tombstone.

    Closed rows and tombstones never re-enter a later run; repeated rows count
    once.
    """
    return changes.where((F.col("valid_to") == open_end()) & (F.col("op") != "D")).select(*_list(columns)).distinct()
