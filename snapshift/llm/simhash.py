"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found exactly:

1. Of six blocks of a fingerprint's 64 bits, two at least are equal in any
   pair with four different bits or fewer.  Rows are therefore dealt out by
   every pair of blocks, and only rows that share one are compared.
2. Each task sorts its rows by Gray rank, which puts similar bit patterns side
   by side, and builds a hierarchy over them.  A node holds the bits that all
   rows below it share.  Differences to a searched fingerprint add up on the
   way down, and a whole group is dropped once they exceed the limit, or taken
   at once when even its free bits cannot exceed it.
3. Links become groups by alternating star contraction, which needs few
   rounds and no task that holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.tables import written

#: Widths of the blocks, from the lowest bit.  Fingerprints within
#: ``len(BLOCKS) - 2`` bits of each other agree in two blocks or more.
BLOCKS = (11, 11, 11, 11, 10, 10)
MOST_BITS = len(BLOCKS) - 2
#: Rows below one node of the hierarchy, per level.
FANOUT = 8


def simhash(text: bytes, words: int = 4) -> int:
    """Fingerprint of the text's word shingles; 0 for a text without words."""
    found = text.lower().split()  # on bytes, both know ASCII only
    if not found:
        return 0
    whole = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    ends = ends[words - 1 :] if len(found) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(whole[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprint(text: str | Column = "text", words: int = 4) -> Column:
    """The 64-bit SimHash of a text column as a long; 0 for null and wordless texts."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = (simhash(t.as_buffer().to_pybytes(), words) if t.is_valid else 0 for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return prints.asNondeterministic()(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


def close_links(prints: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as two arrays of positions) that connect all prints of a bucket with ``most`` different bits or fewer.

    ``prints`` are sorted by bucket and Gray rank; ``ends`` has for each the
    position after its bucket.  Of a group that is close to a print as a whole,
    each member gets one link to that print, once.
    """
    n = len(prints)
    # Per level, from single prints up: the bits shared by all rows of a node, and their values.
    shared, values = [np.full(n, ~np.uint64(0))], [prints]
    while len(shared[-1]) > FANOUT:
        cuts = np.arange(0, len(shared[-1]), FANOUT)
        all_one = np.bitwise_and.reduceat(values[-1] & shared[-1], cuts)
        all_zero = np.bitwise_and.reduceat(~values[-1] & shared[-1], cuts)
        shared.append(all_one | all_zero)
        values.append(all_one)
    links = [np.zeros((2, 0), np.int64)]
    taken = [np.zeros(len(s), bool) for s in shared]  # groups whose members are linked already
    # A search begins at the lowest level where one or two nodes cover the rest of the bucket.
    rest = ends - np.arange(n)
    tops = np.minimum(np.ceil(np.log(np.maximum(rest, 2)) / np.log(FANOUT)).astype(int), len(shared) - 1)
    searches = []
    for top in np.unique(tops[rest > 1]).tolist():
        rows = np.flatnonzero((tops == top) & (rest > 1))
        step = max(64, (1 << 21) // FANOUT**top)  # searches at once, so that the frontier stays small
        searches += [(top, rows[i : i + step]) for i in range(0, len(rows), step)]
    for top, who in searches:
        left, right = who // FANOUT**top, (ends[who] - 1) // FANOUT**top
        count = right - left + 1
        who, node = np.repeat(who, count), np.repeat(left - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
        differ, known = np.zeros(len(who), np.uint8), np.zeros(len(who), np.uint64)
        for level in range(top, -1, -1):
            # Earlier rows have searched for this one; later buckets have their own searches.
            later = ((node + 1) * FANOUT**level - 1 > who) & (node * FANOUT**level < ends[who])
            who, node, differ, known = who[later], node[later], differ[later], known[later]
            fresh = shared[level][node] & ~known
            differ = differ + np.bitwise_count((prints[who] ^ values[level][node]) & fresh)
            near = differ <= most
            who, node, differ = who[near], node[near], differ[near]
            known = shared[level][node]
            if level == 0:
                links.append(np.stack([who, node]))
                break
            whole = differ + np.bitwise_count(~known) <= most
            if whole.any():
                groups, at = np.unique(node[whole], return_index=True)
                links.append(np.stack([who[whole], node[whole] * FANOUT**level]))
                new = ~taken[level][groups]
                groups, by = groups[new], who[whole][at][new]
                taken[level][groups] = True
                size = np.minimum((groups + 1) * FANOUT**level, n) - groups * FANOUT**level
                members = np.arange(int(size.sum())) + np.repeat(groups * FANOUT**level - (np.cumsum(size) - size), size)
                links.append(np.stack([np.repeat(by, size), members]))
                who, node, differ, known = who[~whole], node[~whole], differ[~whole], known[~whole]
            width = np.minimum((node + 1) * FANOUT, len(shared[level - 1])) - node * FANOUT
            child = np.arange(int(width.sum())) + np.repeat(node * FANOUT - (np.cumsum(width) - width), width)
            who, differ, known, node = np.repeat(who, width), np.repeat(differ, width), np.repeat(known, width), child
    left, right = np.concatenate(links, axis=1)
    return left[left != right], right[left != right]


def smallest_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that links lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def bucket_links(most: int, rows: int = 1 << 18):
    """Function for ``mapInArrow``: links within buckets that arrive sorted by bucket and Gray rank."""

    def linked(buckets: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Rows alone in their bucket have nothing to be compared with.
        same = np.append(False, np.all(buckets[:, 1:] == buckets[:, :-1], axis=0))
        some = same | np.append(same[1:], False)
        prints, opens = prints[some], np.flatnonzero(~same[some])
        if not len(prints):
            return
        ends = np.repeat(np.append(opens[1:], len(prints)), np.diff(opens, append=len(prints)))
        root = smallest_reachable(len(prints), *close_links(prints, ends, most))
        far = np.flatnonzero((root != np.arange(len(root))) & (prints[root] != prints))
        if len(far):
            yield pa.RecordBatch.from_pydict({"a": prints[far].view(np.int64), "b": prints[root[far]].view(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []
        for batch in batches:
            if batch.num_rows:
                kept.append(np.stack([batch[c].to_numpy() for c in ("bucket", "part", "print")]))
            if sum(k.shape[1] for k in kept) >= rows:
                whole = np.concatenate(kept, axis=1)
                last = np.flatnonzero(np.any(whole[:2] != whole[:2, -1:], axis=0))
                cut = last[-1] + 1 if len(last) else 0
                kept = [whole[:, cut:]]
                if cut:
                    yield from linked(whole[:2, :cut], whole[2, :cut].view(np.uint64))
        if kept:
            whole = np.concatenate(kept, axis=1)
            yield from linked(whole[:2], np.ascontiguousarray(whole[2]).view(np.uint64))

    return run


def near_links(prints: DataFrame, most: int = MOST_BITS, bucket_rows: int = 50_000) -> DataFrame:
    """Links (a, b) that connect all values of ``print`` with ``most`` different bits or fewer.

    Only connection counts: close values are reachable from each other, but not
    every pair of them gets a row.  A bucket of more than ``bucket_rows``
    values is split into parts, and every pair of parts is compared by a task
    of its own.
    """
    if not 0 <= most <= MOST_BITS:
        raise ValueError(f"fingerprints can be linked at up to {MOST_BITS} differing bits")
    starts = np.cumsum((0, *BLOCKS))
    masks = [((1 << w) - 1) << int(s) for w, s in zip(BLOCKS, starts)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(masks[a] | masks[b])))) for i, (a, b) in enumerate(combinations(range(len(BLOCKS)), 2))])
    dealt = prints.select("print", F.explode(keys).alias("bucket"))
    large = written(
        dealt.groupBy("bucket").count().where(F.col("count") > bucket_rows).select("bucket", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts")),
        "large-buckets",
    )
    own = F.pmod(F.xxhash64("print"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    dealt = (
        dealt.join(large, "bucket", "left").withColumn("parts", F.coalesce(F.col("parts").cast("bigint"), F.lit(1).cast("bigint")))
        .select("print", "bucket", "parts", own.alias("own"), other.alias("other"))
        .select("print", "bucket", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("part"))
    )
    rank = F.col("print")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        dealt = dealt.withColumn("rank", rank)
        rank = F.col("rank")
    dealt = dealt.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "rank")
    return dealt.select("bucket", "part", "print").mapInArrow(bucket_links(most), "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """Each value that occurs in the links (a, b), as ``node``, with the smallest value it is connected to, as ``root``.

    Alternates two contractions: every node hands its larger neighbours, then
    its smaller ones, to the smallest neighbour, until all hang on their root.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        links = written(small.select("x.a", "x.b").where("a != b").distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if tuple(before) == tuple(state):
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select(F.col("b"), F.col("b")).distinct())


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, most: int = MOST_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``, the smallest id of its group.

    Documents without words share the fingerprint 0 and so one group.  Rows
    with the same id and text give equal rows; rows without id get no group
    (null) unless one with an id shares their fingerprint's group.
    """
    prints = written(docs.select(F.col(id).alias("id"), fingerprint(text, words).alias("print")), "fingerprints")
    firsts = written(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected(near_links(firsts.select("print"), most))
    grouped = written(firsts.join(roots, firsts["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root")), "rooted")
    # Stored apart from the join, which can then split the rows of a large group over tasks.
    smallest = written(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "smallest-ids")
    groups = written(grouped.join(smallest, "root").select("print", "component_id"), "groups")
    return prints.join(groups, "print").select(F.col("id").alias(id), F.col("print").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of four-word shingles, linked at four bits or fewer."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
