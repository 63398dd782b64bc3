"""Binary files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow import fs
from pyspark import TaskContext


def task_file(folder: str, ending: str) -> tuple[str, object]:
    """Name and open stream of a new file for the running task.

    The name holds the task's partition and is new for every attempt: an
    attempt that fails leaves a file that no list of results names, and never
    touches the file of another one.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}{ending}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str):
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def ranges_read(file, offsets: np.ndarray, lengths: np.ndarray, gap: int = 1 << 16, most: int = 8 << 20) -> Iterator[bytes]:
    """The bytes of each range, ascending by offset; ranges up to ``gap`` bytes apart share a read of up to ``most`` bytes."""
    first = 0
    while first < len(offsets):
        last = first + 1
        while last < len(offsets) and offsets[last] - offsets[last - 1] - lengths[last - 1] <= gap and offsets[last] + lengths[last] - offsets[first] <= most:
            last += 1
        start = int(offsets[first])
        data = file.read_at(int(offsets[last - 1] + lengths[last - 1]) - start, start)
        for o, n in zip(offsets[first:last].tolist(), lengths[first:last].tolist()):
            yield data[o - start : o - start + n]
        first = last
