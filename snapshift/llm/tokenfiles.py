"""Token ids of a corpus in compressed files that can be read one document at a time.

A file follows the seekable Zstandard format: one independent frame per
document with its ids as little-endian unsigned 32-bit integers, then a frame
with the document ids (64-bit), then a skippable frame with the seek table:
every frame's compressed size, size and checksum.  A reader fetches the table
from the end of the file and then only the frames it needs.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from snapshift.llm.batches import WordCache, distinct_pieces, joined, text_slices
from snapshift.llm.files import open_file, ranges_read, task_file
from snapshift.llm.tables import written
from snapshift.sources.files import new_workspace

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_TABLE = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_STOP = np.isin(np.arange(256), list(b".,"))


@lru_cache(maxsize=2)
def _tokenizer(description: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and which of its ids end a word."""
    tokenizer = Tokenizer.from_str(description)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return tokenizer, ends


@lru_cache(maxsize=2)
def _known_words(description: str) -> WordCache:
    """Words that a worker process has encoded, by tokenizer."""
    return WordCache(np.uint32)


def word_ids(description: str, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all words, and where in them each word's ids start and how many they are."""
    tokenizer, ends = _tokenizer(description)
    plain = np.fromiter(map(str.isalpha, words), bool, len(words))
    sizes = np.zeros(len(words), np.int64)
    numbers = np.flatnonzero(plain)
    groups = [numbers[i : i + 1000] for i in range(0, len(numbers), 1000)]
    # Words of letters are encoded many at a time: each ends at its one word-end token.
    single = [np.flatnonzero(~plain)]
    parts, order = [], []
    for at in range(0, len(groups), 64):
        some = groups[at : at + 64]
        for group, found in zip(some, tokenizer.encode_batch_fast([" ".join([words[i] for i in g]) for g in some], add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            last = np.flatnonzero(ends[ids])
            if len(last) != len(group):  # a letter whose lower case is more than a letter
                single.append(group)
                continue
            sizes[group] = np.diff(last, prepend=-1)
            parts.append(ids)
            order.append(group)
    rest = np.concatenate(single)
    for at in range(0, len(rest), 10_000):
        some = rest[at : at + 10_000]
        found = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False)]
        sizes[some] = [len(f) for f in found]
        parts += found
        order.append(some)
    order = np.concatenate(order) if order else np.zeros(0, np.int64)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    starts = np.zeros(len(words), np.int64)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    return flat, starts, sizes


def token_ids(description: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text, as the tokenizer encodes it whole; null counts as empty.

    For tokenizers that drop white space and split words from stops, so that a
    text's ids are those of its words: each distinct word is encoded once.
    """
    for data, bounds in text_slices(texts, 16 << 20):
        first, space = np.zeros(len(data) + 1, bool), _SPACE[data]
        first[bounds] = True
        before = np.append(np.uint8(32), data)[:-1]
        cuts = first[:-1] | (space != _SPACE[before]) | _LETTER[before] & _STOP[data] | _STOP[before] & _LETTER[data]
        starts = np.flatnonzero(cuts)
        words, codes = distinct_pieces(data, starts)
        word = ~space[starts]
        starts, codes = starts[word], codes[word]
        known = _known_words(description).values(words, lambda new: word_ids(description, new.cast(pa.large_string()).to_pylist()))
        ids, ends = joined(*known, codes, np.searchsorted(starts, bounds))
        yield from np.split(ids, ends[1:-1])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``, ascending by document id.

    Returns the list of files: ``part`` (their order), ``file``, ``documents``,
    ``n_ids`` and ``start``, the number of ids in all files before.  Rows
    without a document id come first; null texts have only the end id.
    """
    with open(tokenizer, encoding="utf-8") as f:
        description = f.read()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        file, compress, table, numbers, total = None, zstandard.ZstdCompressor(level=3), [], [], 0

        def add(data: bytes) -> None:
            frame = compress.compress(data)
            file.write(frame)
            table.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

        for batch in batches:
            if batch.num_rows and file is None:
                name, file = task_file(folder, ".tokens.zst")
            for ids in token_ids(description, batch["text"]):
                add(np.append(ids, np.uint32(end_id)).astype("<u4").tobytes())
                total += len(ids) + 1
            numbers.append(pc.fill_null(batch["id"], -(1 << 63)).to_numpy(zero_copy_only=False))
        if file is None:
            return
        documents = len(table)
        add(np.concatenate(numbers).astype("<i8").tobytes())
        entries = np.array(table, _TABLE).tobytes()
        file.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(table), 0x80, SEEKABLE))
        file.close()
        part = int(re.search(r"/part-(\d+)-[^/]*$", name)[1])
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": documents, "n_ids": total}])

    rows = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = written(rows.mapInArrow(write, "part long, file string, documents long, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0).cast("bigint")))


def read_file(uri: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Document id, number of ids before it in the file, and ids (as bytes) of all or the wanted documents."""
    with open_file(uri) as file:
        size = file.size()
        frames, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError(f"{uri}: no seek table with checksums")
        table = np.frombuffer(file.read_at(frames * _TABLE.itemsize, size - 9 - frames * _TABLE.itemsize), _TABLE)
        ends = np.cumsum(table["packed"], dtype=np.int64)
        offsets, open_frame = ends - table["packed"], zstandard.ZstdDecompressor().decompress

        def content(frame: bytes, i: int) -> bytes:
            data = open_frame(frame, max_output_size=int(table["size"][i]))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table["checksum"][i]:
                raise ValueError(f"{uri}: frame {i} is damaged")
            return data

        last = frames - 1
        numbers = np.frombuffer(content(file.read_at(int(table["packed"][last]), int(offsets[last])), last), "<i8")
        before = (np.cumsum(table["size"], dtype=np.int64) - table["size"]) // 4
        chosen = np.arange(last) if wanted is None else np.flatnonzero(np.isin(numbers, list(wanted)))
        for i, frame in zip(chosen.tolist(), ranges_read(file, offsets[chosen], table["packed"][chosen].astype(np.int64))):
            yield None if numbers[i] == -(1 << 63) else int(numbers[i]), int(before[i]), content(frame, i)


def read_token_files(files: DataFrame, wanted: Iterable[int] | None = None) -> DataFrame:
    """The documents in the listed files: ``doc_id``, ``start`` (ids of all documents before) and ``ids`` (binary).

    ``wanted`` limits the result to a few document ids; only their frames are read.
    """
    wanted = None if wanted is None else set(wanted)
    names = ["doc_id", "start", "ids"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, size = [], 0
                for doc_id, before, ids in read_file(row["file"], wanted):
                    found.append((doc_id, row["start"] + before, ids))
                    size += len(ids)
                    if size > 8 << 20:
                        yield _rows(found, names)
                        found, size = [], 0
                if found:
                    yield _rows(found, names)

    # One task per file: the rows are few, the files are not small.
    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _rows(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write the whole corpus as token files, each document closed by id 2, and report what they hold per document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    files = write_token_files(docs, new_workspace(spark, "tokens"), tokenizer, end_id=2)
    found = read_token_files(files)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
