"""Arrow and numpy helpers for operators that handle a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, most: int = 8 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text offsets of whole texts, about ``most`` bytes at a time.

    A longer text makes a slice of its own.  Null counts as empty.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else [0]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def array_slices(texts: pa.Array, most: int = 8 << 20) -> Iterator[pa.Array]:
    """The array in slices of about ``most`` bytes of text; an empty array as one slice."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b or not len(texts):
            yield texts.slice(a, b - a)


def distinct_pieces(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut ``data`` at ``starts`` (the first is 0): the distinct pieces, and the number of each piece."""
    if not len(starts):
        return pa.array([], pa.large_binary()), np.zeros(0, np.int32)
    bounds = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return pieces.dictionary, pieces.indices.to_numpy()


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def joined(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pieces: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of each row, and row offsets: row i joins those of ``pieces[bounds[i]:bounds[i + 1]]``.

    Piece p stands for ``flat[starts[p] : starts[p] + lengths[p]]``.
    """
    sizes = lengths[pieces]
    ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
    out, step = np.empty(int(ends[-1]), flat.dtype), 1 << 18
    for first in range(0, len(pieces), step):  # in parts, as positions take more room than values
        part = pieces[first : first + step]
        out[ends[first] : ends[min(first + step, len(pieces))]] = flat[spans(starts[part], lengths[part])]
    return out, ends[bounds]


class WordCache:
    """Remembers what words were turned into, for as many words as first came, up to ``most``.

    A worker process keeps one across its tasks: most words of a batch have
    occurred before.
    """

    def __init__(self, kind: type, most: int = 300_000) -> None:
        self.most = most
        self.words = pa.array([], pa.large_binary())
        self.flat, self.starts, self.lengths = np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def values(self, words: pa.Array, work_out) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values of all words in one array, with where each word's start and how many they are.

        ``work_out`` gives the same three for words that are not known yet.
        """
        at = pc.index_in(words, value_set=self.words) if len(self.words) else pa.nulls(len(words), pa.int32())
        new = at.is_null()
        fresh = words.filter(new)
        flat, starts, lengths = work_out(fresh)
        flat, starts = np.concatenate([self.flat, flat]), starts + len(self.flat)
        where = pc.fill_null(at, 0).to_numpy()
        missing = new.to_numpy(zero_copy_only=False)
        out = np.empty((2, len(words)), np.int64)
        out[:, missing] = starts, lengths
        out[:, ~missing] = self.starts[where[~missing]], self.lengths[where[~missing]]
        if len(self.words) + len(fresh) <= self.most:
            self.words, self.flat = pa.concat_arrays([self.words, fresh]), flat
            self.starts, self.lengths = np.append(self.starts, starts), np.append(self.lengths, lengths)
        return flat, out[0], out[1]
