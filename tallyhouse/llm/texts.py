"""Helpers for Arrow text batches within a task: size-bounded slicing, word splitting and n-gram hashing."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Approximate bytes of text that a task processes at a time. A single long text may exceed this.
SLICE_BYTES = 2**20
# Estimated per-row overhead, which also bounds the size of a slice of very short texts.
ROW_BYTES = 1024
WHITE_SPACE = re.compile(rb"\s")
# Regex character class ranges for scripts written without spaces: Thai, Lao, Myanmar, Khmer, Kana and Han.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def readable(text: Column | str) -> Column:
    """Sanitize a text column for Python: replace invalid UTF-8 and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def apply_text_udf(
    function: Callable[..., pa.Array], result_type: str, *texts: Column | str
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of the text columns. It must return one value per row."""

    @arrow_udf(result_type)
    def apply(*batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[rows] for column in batch))
                for rows in iter_batch_slices(*batch)
            ]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it in every pushed-down filter.
    return apply.asNondeterministic()(*map(readable, texts))


def iter_batch_slices(*texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` bytes each."""
    row_sizes = (
        sum(as_numpy(pc.binary_length(column)).astype(np.int64) for column in texts)
        + ROW_BYTES
    )
    splits = np.flatnonzero(np.diff(np.cumsum(row_sizes) // size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *splits.tolist(), len(row_sizes)])
    )


def iter_text_chunks(
    texts: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield text chunks and their row indices, about ``size`` bytes at a time. Long texts are split at whitespace."""
    offsets, content = as_bytes(texts)
    bounds, rows = offsets, np.arange(len(texts))
    for row in np.flatnonzero(np.diff(offsets) > size)[::-1]:
        splits = [offsets[row]]
        while match := WHITE_SPACE.search(
            content.data, splits[-1] + size, offsets[row + 1]
        ):
            splits.append(match.start())
        bounds, rows = np.insert(bounds, row + 1, splits[1:]), np.insert(
            rows, row, [row] * (len(splits) - 1)
        )
    chunks = from_bytes(bounds, content)
    return (
        (chunks[batch_slice], rows[batch_slice])
        for batch_slice in iter_batch_slices(chunks, size=size)
    )


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
    _, offsets, content = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_bytes(offsets: np.ndarray, content: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)
    )


def as_struct(**columns) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def as_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64 to unsigned 64-bit values, so that similar inputs give unrelated outputs."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    encoded = as_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def repeat_with_ordinals(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based ordinal of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts. Words are delimited by ASCII whitespace."""

    vocabulary: pa.Array
    entries: np.ndarray
    rows: np.ndarray
    per_row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. ``entries`` holds each word's ``vocabulary`` index and ``rows`` its source row."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        rows = as_numpy(pc.list_parent_indices(tokens).filter(is_word))
        return cls(
            encoded.dictionary,
            as_numpy(encoded.indices),
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one value per word."""
        totals = np.zeros(len(self.per_row), np.int64)
        has_words = self.per_row > 0
        row_offsets = np.cumsum(self.per_row) - self.per_row
        totals[has_words] = np.add.reduceat(
            word_values, row_offsets[has_words], dtype=np.int64
        )
        return totals

    def total_by_entry(self, entry_values: np.ndarray) -> np.ndarray:
        """Return the sum over each text's words, given one value per vocabulary entry."""
        return self.total(entry_values[self.entries])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return, at each word, a hash of the window of up to ``width`` words starting there and a remaining count.

        The count is the number of words left in the text, including the current one.
        """
        n_words = len(self.entries)
        n_remaining = np.cumsum(self.per_row)[self.rows] - np.arange(n_words)
        word_hashes = np.append(
            hash_strings(self.vocabulary)[self.entries], np.zeros(width, np.uint64)
        )
        window_hashes = np.zeros(n_words, np.uint64)
        for offset in range(width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += word_hashes[offset : offset + n_words] * (
                n_remaining > offset
            )
        return mix64(window_hashes), n_remaining
