"""SentencePiece encoding and decoding of whole columns of text.

Encodes byte-pair models exactly as the SentencePiece library does, but for a
batch of texts at once:

1. The distinct words of the batch are joined into one string and its suffixes
   are sorted.
2. A binary search finds, for every piece of the vocabulary, the range of
   suffixes that begin with it, and so all places where it occurs.
3. These occurrences are the edges of a lattice.  Sorted by position, they are
   relaxed from left to right: an edge extends the best path to its start if
   merging would leave the path's last piece and the edge's piece side by side.
   Exactly one edge per position does, so the path is the merge result.

Texts that are not covered by the vocabulary fall back to byte pieces.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm.batches import WordCache, array_slices, distinct_pieces, joined, spans, text_slices

SPACE = "▁"
#: Characters of distinct words that are indexed at once.
BLOCK = 1 << 19
_NONE = np.iinfo(np.int32).max


@dataclass
class PieceModel:
    """A byte-pair vocabulary.  Tokens are numbered in merge order: first single characters, then pieces.

    ``ids`` gives a token's id in the model file; ``left`` and ``right`` the
    two tokens that merge into it (itself for a character).
    """

    characters: np.ndarray  # code points, ascending
    ids: np.ndarray
    lengths: np.ndarray
    spelling: np.ndarray  # tokens x longest, character numbers from 1, then zeros
    left: np.ndarray
    right: np.ndarray
    merges: tuple[np.ndarray, np.ndarray]  # sorted pairs of tokens and what they merge into
    byte_ids: np.ndarray
    space: int
    space_runs: dict[int, int]  # lengths of the pieces made of spaces only, and their ids
    surfaces: list[bytes]  # what each id stands for when decoded
    digest: str  # of the model file

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file: byte-pair, with byte pieces, no text normalisation, spaces only at the start of pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = {model.id_to_piece(i): i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in plain) or not any(map(model.is_byte, every)):
            raise ValueError(f"{path}: needs byte pieces, and pieces with spaces at their start only")
        runs = {len(p): i for p, i in plain.items() if not p.strip(SPACE)}
        order = sorted((p for p in plain if len(p) == 1), key=ord)
        characters = np.array([ord(p) for p in order])
        number = {p: n for n, p in enumerate(order)}
        left, right, merges = list(range(len(order))), list(range(len(order))), {}
        for piece in sorted((p for p in plain if len(p) > 1 and p.strip(SPACE)), key=lambda p: (-model.get_score(plain[p]), plain[p])):
            for cut in range(1, len(piece)):
                a, b = number.get(piece[:cut]), number.get(piece[cut:])
                if a is not None and b is not None and _stay_apart(a, b, left, right, merges):
                    merges[a, b] = number[piece] = len(order)
                    order.append(piece)
                    left.append(a)
                    right.append(b)
                    break  # a piece that no merge leads to is never produced
        lengths = np.array([len(p) for p in order], np.int32)
        spelling = np.zeros((len(order), int(lengths.max())), np.int32)
        for n, piece in enumerate(order):
            spelling[n, : len(piece)] = np.searchsorted(characters, [ord(c) for c in piece]) + 1
        pairs = np.array(sorted((a << 32 | b, m) for (a, b), m in merges.items()), np.int64).reshape(-1, 2)
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        surfaces = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in every]
        surfaces[model.unk_id()] = " ⁇ ".encode()  # the library's sign for an unknown piece
        for b, i in enumerate(byte_ids.tolist()):
            surfaces[i] = bytes([b])
        return cls(
            characters, np.array([plain[p] for p in order], np.int32), lengths, spelling, np.array(left, np.int32), np.array(right, np.int32),
            (pairs[:, 0].copy(), pairs[:, 1].astype(np.int32)), byte_ids, number[SPACE], runs, surfaces,
            hashlib.sha1(model.serialized_model_proto()).hexdigest(),
        )

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves tokens a and b as they are when they stand side by side; remembers earlier answers."""
        keys, answers = known_pairs(self.digest)
        pair = a.astype(np.int64) << 32 | b
        slot = (pair * 0x9E3779B97F4A7C1 >> 20) & (len(keys) - 1)
        out, new = answers[slot], np.flatnonzero(keys[slot] != pair)
        if len(new):
            out[new] = self._stay_apart(a[new], b[new])
            keys[slot[new]] = pair[new]
            answers[slot[new]] = out[new]
            # Two new pairs may share a slot: store the answer of the pair that stayed.
            kept = keys[slot[new]] == pair[new]
            answers[slot[new][kept]] = out[new][kept]
        return out

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out, at = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), _NONE, np.int32)
        pairs, merged = self.merges
        while len(at):
            pair = a.astype(np.int64) << 32 | b
            slot = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            sooner = (pairs[slot] == pair) & (merged[slot] < limit)
            out[at[sooner]] = False
            # Undo the later of the two merges; where that one is a character, the other.
            a_first = np.where(a > b, self.right[a] != a, self.left[b] == b)
            new_a, new_b = np.where(a_first, self.right[a], a), np.where(a_first, b, self.left[b])
            limit = np.where(a_first, a, b + 1)
            go = ~sooner & ((new_a != a) | (new_b != b))
            at, a, b, limit = at[go], new_a[go], new_b[go], limit[go]
        return out

    def run(self, spaces: int) -> list[int]:
        """Ids of a run of spaces: merged from the left whenever the two last pieces form a piece."""
        stack: list[int] = []
        for _ in range(spaces):
            stack.append(1)
            while len(stack) > 1 and stack[-1] + stack[-2] in self.space_runs:
                stack.append(stack.pop() + stack.pop())
        return [self.space_runs[n] for n in stack]


@lru_cache(maxsize=2)
def known_pairs(digest: str) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that a worker process has looked at, with the answers, by model."""
    return np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)


@lru_cache(maxsize=2)
def known_words(digest: str) -> WordCache:
    """Words that a worker process has encoded, by model."""
    return WordCache(np.int32)


def _stay_apart(a: int, b: int, left: list[int], right: list[int], merges: dict[tuple[int, int], int]) -> bool:
    """As ``PieceModel.stay_apart``, for one pair while the vocabulary is read."""
    limit = _NONE
    while merges.get((a, b), _NONE) >= limit:
        if right[a] != a if a > b else left[b] == b:
            limit, after = a, right[a]
            if after == a:
                return True
            a = after
        else:
            limit, after = b + 1, left[b]
            if after == b:
                return True
            b = after
    return False


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in order of the ``depth`` characters that follow, by prefix doubling."""
    rank, reach = text.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key)
        reach *= 2
        if reach >= depth:
            return order
        key = key[order]
        rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))


def occurrences(text: np.ndarray, suffixes: np.ndarray, spelling: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each spelling the first suffix that begins with it, and how many do, by binary search."""
    padded = np.append(text, np.zeros(spelling.shape[1], text.dtype))
    inside = np.arange(spelling.shape[1]) < lengths[:, None]
    found = []
    for past in (False, True):
        low, high = np.zeros(len(lengths), np.int64), np.full(len(lengths), len(suffixes))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            differ = np.where(inside[open_], padded[suffixes[middle][:, None] + np.arange(spelling.shape[1])] - spelling[open_], 0)
            first = differ[np.arange(len(open_)), (differ != 0).argmax(axis=1)]
            before = first <= 0 if past else first < 0
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        found.append(low)
    return found[0], found[1] - found[0]


def encode_words(model: PieceModel, points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of words, one after the other, and the number of ids of each.

    ``points`` has the words' code points; spaces occur at the start of words only.
    """
    # Words lie one after the other with a zero behind each.
    at = np.cumsum(sizes + 1) - sizes - 1
    number = np.minimum(np.searchsorted(model.characters, points), len(model.characters) - 1)
    known = model.characters[number] == points
    text = np.zeros(int((sizes + 1).sum()), np.int32)
    where = spans(at, sizes)
    text[where] = np.where(known, number + 1, len(model.characters) + 1)
    suffixes = sorted_suffixes(text, model.spelling.shape[1])
    first, count = occurrences(text, suffixes, model.spelling, model.lengths)
    piece = np.repeat(np.arange(len(count), dtype=np.int32), count)
    start = suffixes[spans(first, count)].astype(np.int32)
    offset = np.zeros(len(text), np.int32)  # of each character in its word
    offset[where] = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # last[i]: the piece on the path that ends before i; an unknown character stands for itself, marked -1.
    last = np.full(len(text) + 1, -1, np.int32)
    until = offset[start] + model.lengths[piece]
    order = np.argsort(until)
    start, piece = start[order], piece[order]
    steps = np.append(0, np.cumsum(np.bincount(until)))
    for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
        if a < b:
            s, p = start[a:b], piece[a:b]
            before = np.where(offset[s] > 0, last[s], -1)
            fits = (before < 0) | model.stay_apart(np.maximum(before, 0), p)
            last[s[fits] + model.lengths[p[fits]]] = p[fits]
    # Back from the words' ends; every position reached ends a piece.
    ends, here = np.zeros(len(text) + 1, bool), (at + sizes)[sizes > 0]
    begin = at[sizes > 0]
    while len(here):
        ends[here] = True
        here = here - np.where(last[here] < 0, 1, model.lengths[last[here]])
        here, begin = here[here > begin], begin[here > begin]
    ends = np.flatnonzero(ends)
    token, word = last[ends], np.searchsorted(at, ends - 1, "right") - 1
    # What each token writes: its id, an unknown character's bytes, or a run of spaces at once.
    spaces = np.bincount(word[token == model.space], minlength=len(sizes))
    opens = np.append(True, word[1:] != word[:-1])[: len(word)]
    runs = opens & (spaces[word] > 1)
    keep = opens | (token != model.space)
    plain = np.zeros(len(text), np.int64)
    plain[where] = points
    code = np.where(token >= 0, token, len(model.ids) + plain[ends - 1])
    code = np.where(runs, -spaces[word], code)[keep]
    kinds, code = np.unique(code, return_inverse=True)
    writes = [
        model.run(-k) if k < 0 else [model.ids[k]] if k < len(model.ids) else model.byte_ids[list(chr(k - len(model.ids)).encode())]
        for k in kinds.tolist()
    ]
    lengths = np.array([len(w) for w in writes], np.int64)
    flat = np.concatenate([np.asarray(w, np.int32) for w in writes]) if writes else np.zeros(0, np.int32)
    ids = flat[spans((np.cumsum(lengths) - lengths)[code], lengths[code])]
    return ids, np.bincount(word[keep], weights=lengths[code], minlength=len(sizes)).astype(np.int64)


def encode_distinct(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of words that each begin with a space, a block of words at a time."""
    words = words.cast(pa.large_string())
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    flat, counts, begin = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // BLOCK)) + 1
    for end in [*cuts.tolist(), len(words)]:
        if begin < end:
            block = "".join(words[begin:end].to_pylist()).replace(" ", SPACE)
            ids, sizes = encode_words(model, np.frombuffer(block.encode("utf-32-le"), np.uint32).astype(np.int64), lengths[begin:end])
            flat.append(ids)
            counts.append(sizes)
        begin = end
    counts = np.concatenate(counts)
    return np.concatenate(flat), np.cumsum(counts) - counts, counts


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Lists of piece ids; null and empty texts have none."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for data, bounds in text_slices(texts, 16 << 20):
        opens = data == 32
        opens[1:] &= data[:-1] != 32
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(opens)
        words, codes = distinct_pieces(data, starts)
        known = known_words(model.digest).values(words, lambda new: encode_distinct(model, new))
        out, ends = joined(*known, codes, np.searchsorted(starts, bounds))
        ids.append(out)
        sizes.append(np.diff(ends))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(ids)))


def decode_ids(model: PieceModel, ids: pa.Array) -> pa.Array:
    """Texts of lists of piece ids; null has none.  Bytes that are not UTF-8 become U+FFFD."""
    lengths = np.array([len(s) for s in model.surfaces], np.int64)
    surfaces = np.frombuffer(b"".join(model.surfaces), np.uint8)
    filled = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    data, bounds = joined(surfaces, np.cumsum(lengths) - lengths, lengths, ids.flatten().to_numpy(), np.append(0, np.cumsum(filled)))
    # The space put before every text goes again.
    starts = bounds[:-1] + (np.append(data, 0)[bounds[:-1]] == 32) * (bounds[1:] > bounds[:-1])
    whole = data.tobytes()
    texts = [whole[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), bounds[1:].tolist())]
    return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def encoded(model: PieceModel, text: str | Column = "text") -> Column:
    """The piece ids of a text column, as the library's ``encode`` gives them; none for null.

    Decoding gives the text back, but for the character U+2581, which the
    model uses for a space and which comes back as one.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(model, texts)

    return encode.asNondeterministic()(text)


def decoded(model: PieceModel, ids: str | Column) -> Column:
    """The text of a column of piece ids; null for null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_ids(model, ids)

    return decode.asNondeterministic()(ids)


def default_model() -> PieceModel:
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def with_pieces(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, ``n_pieces`` and the text ``decoded`` from them, in place of the text and of columns with these names."""

    @F.arrow_udf("pieces array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        parts = []
        for some in array_slices(texts):
            pieces = encode_texts(model, some)
            parts.append(pa.StructArray.from_arrays([pieces, decode_ids(model, pieces)], ["pieces", "decoded"]))
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts)

    docs = docs.withColumn("__both", both.asNondeterministic()(text)).drop(text, "pieces", "n_pieces", "decoded")
    return docs.withColumns({"pieces": F.col("__both.pieces"), "n_pieces": F.size("__both.pieces"), "decoded": F.col("__both.decoded")}).drop("__both")


def encode_documents(spark: SparkSession, tables: str, model: PieceModel | None = None) -> DataFrame:
    """Every document's piece ids, and the text that decoding them gives back."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return with_pieces(docs, model or default_model())
