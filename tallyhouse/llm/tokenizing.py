"""Helpers for broadcasting a tokenizer and caching its results on each worker."""

import os
from collections.abc import Callable, Iterable, Sized
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyhouse.llm.texts import as_bytes, as_numpy, hash_strings

# Longer strings rarely recur and are not cached. Together with the entry limit, this bounds a cache's memory use.
MAX_CACHED_LENGTH = 48

Tool = TypeVar("Tool")


def read_tokenizer(file: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable.

    The file is read on the driver, so executors do not need a copy.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


class WorkerSingleton(Generic[Tool]):
    """An object that each Python worker builds once from broadcast arguments and reuses across tasks.

    Its cached state must only affect performance, since a replacement worker starts from scratch. It should avoid
    reference cycles, so that its memory is freed as soon as the worker moves on to another job.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Tool], *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Tool:
        worker_state = self._shared.value
        if "built" not in worker_state:
            worker_state["built"] = self._build(*worker_state["arguments"])
        return worker_state["built"]


class Cache(dict):
    """A cache of at most ``capacity`` entries that computes values on a miss.

    When full, it evicts the newer half of its entries, since frequent strings tend to be seen first.
    """

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Sized):
        value = self._compute(key)
        self.remember(key, value)
        return value

    def remember(self, key: Sized, value) -> None:
        if len(key) <= MAX_CACHED_LENGTH:
            self[key] = value
            if len(self) > self._capacity:
                for _ in range(len(self) - self._capacity // 2):
                    self.popitem()


class PackedCache:
    """A string-to-bytes cache backed by ``max_bytes`` of flat arrays, using about a third of the memory of a dict.

    Each string hashes to a slot that points to its entry until a colliding string overwrites the slot. When full, the
    cache stops accepting entries, since frequent strings tend to be seen first.
    """

    def __init__(self, max_bytes: int):
        self._slots = np.zeros(max_bytes // 16 + 1, np.int32)
        # Keys and values are interleaved in one buffer. The first entry maps the empty string to empty bytes.
        self._offsets = np.zeros(max_bytes // 24 + 3, np.int32)
        self._content = np.zeros(7 * max_bytes // 12, np.uint8)
        self._size = 2

    def look_up(
        self, strings: pa.Array, compute: Callable[[list[str]], Iterable[bytes]]
    ) -> pa.Array:
        """Return the bytes for each of ``strings``, which must be distinct. Cache misses are computed in one call."""
        slots = (hash_strings(strings) % np.uint64(len(self._slots))).view(np.int64)
        entries = self._slots[slots] * as_numpy(pc.not_equal(strings, ""))
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        cached = pa.Array.from_buffers(pa.binary(), self._size, buffers)
        is_miss = pc.not_equal(cached.take(entries), strings.view(pa.binary()))
        misses = strings.filter(is_miss)
        computed = pa.array(list(compute(misses.to_pylist())), pa.binary())
        is_short = as_numpy(pc.binary_length(misses)) <= MAX_CACHED_LENGTH
        self._remember(
            slots[as_numpy(is_miss)][is_short],
            misses.filter(is_short),
            computed.filter(is_short),
        )
        return pc.replace_with_mask(cached.take(entries + 1), is_miss, computed)

    def _remember(self, slots: np.ndarray, strings: pa.Array, values: pa.Array) -> None:
        interleave_order = np.arange(2 * len(slots)).reshape(2, -1).T.ravel()
        offsets, content = as_bytes(
            pa.concat_arrays([strings.view(pa.binary()), values]).take(interleave_order)
        )
        new_size = self._size + len(interleave_order)
        used_bytes = self._offsets[self._size]
        if new_size < len(self._offsets) and used_bytes + len(content) <= len(
            self._content
        ):
            self._offsets[self._size : new_size + 1] = used_bytes + offsets
            self._content[used_bytes : used_bytes + len(content)] = content
            self._slots[slots], self._size = (
                np.arange(self._size, new_size, 2),
                new_size,
            )
