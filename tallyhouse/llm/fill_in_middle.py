"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022): move a text's middle span to the end.

Each batch of texts is split into fixed-size byte blocks, and a Fenwick tree stores the number of units and code points
that start in each block. To split after k units, binary lifting finds the block containing that boundary and the number
of code points before it, so only that block is scanned. The Python UDF returns three integers per text, and Spark
rearranges the text natively. No shuffle is needed, and all random choices are determined by the seed and document ID.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring_index,
    when,
)

from tallyhouse.llm.texts import (
    SLICE_BYTES,
    as_bytes,
    as_numpy,
    as_struct,
    readable,
    iter_batch_slices,
)

BLOCK_BYTES = 128

UnitRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _is_character_start(_before: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return byte & 0xC0 != 0x80


def _is_word_start(before: np.ndarray, byte: np.ndarray) -> np.ndarray:
    whitespace = list(b" \t\n\v\f\r")
    return np.isin(before, whitespace) & ~np.isin(byte, whitespace)


def _is_line_start(before: np.ndarray, _byte: np.ndarray) -> np.ndarray:
    return before == ord("\n")


# The start of a text also starts a unit. Lines include their line feed, and words include trailing whitespace.
UNITS: dict[str, UnitRule] = {
    "character": _is_character_start,
    "word": _is_word_start,
    "line": _is_line_start,
}


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the prefix, suffix and middle. They must not overlap, so the transformation is reversible."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        if is_nested or any(
            b.startswith(a[n:])
            for a, b in product(tokens, tokens)
            for n in range(1, len(a))
        ):
            raise ValueError(f"The sentinels {tokens} overlap")


def with_infilling(
    docs: DataFrame,
    seed: int = 0,
    unit: str = "line",
    fim_percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the FIM-transformed ``output`` for each text.

    The first four 32-bit integers of the SHA-256 of ``<seed>:<doc_id>`` determine the two split points, whether the
    text is transformed (``fim_percent`` of texts), and whether its suffix comes first (``spm_percent`` of those):

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    - ``plain``: untransformed, with null lengths. Always used if the text is null, empty or contains a sentinel.

    Equal split points produce an empty middle. Duplicate rows are split identically, and a null ID is hashed as an
    empty string. The index uses only 16 bytes per block, regardless of text length.
    """
    rule = UNITS[unit]

    @arrow_udf("n_units bigint, prefix_chars bigint, middle_chars bigint")
    def find_splits(texts: pa.Array, hash_a: pa.Array, hash_b: pa.Array) -> pa.Array:
        hashes = np.stack([as_numpy(hash_a), as_numpy(hash_b)])
        return pa.concat_arrays(
            [
                BlockIndex(texts[rows], rule, block_bytes).cut(hashes[:, rows])
                for rows in iter_batch_slices(texts)
            ]
        )

    digest = sha2(concat_ws("", lit(f"{seed}:"), "doc_id"), 256)
    hash_a, hash_b, fim_hash, spm_hash = (
        conv(digest.substr(1 + 8 * n, 8), 16, 10).cast("bigint") for n in range(4)
    )
    text = readable("text")
    is_plain = (text == "") | (fim_hash % 100 >= fim_percent)
    for token in astuple(sentinels):
        is_plain |= text.contains(token)
    form = (
        when(is_plain, "plain")
        .when(spm_hash % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    splits = col("output")
    is_transformed = col("form") != "plain"
    return docs.withColumns(
        {"form": form, "output": find_splits(text, hash_a, hash_b)}
    ).withColumns(
        {
            "n_units": splits.n_units,
            "prefix_chars": when(is_transformed, splits.prefix_chars),
            "middle_chars": when(is_transformed, splits.middle_chars),
            "output": _rearrange_text(text, col("form"), splits, sentinels),
        }
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` of ``with_infilling``."""

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = substring_index(output, middle, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )


class FenwickTree:
    """Prefix sums over rows of counts. Each method is vectorized over an array of queries."""

    def __init__(self, counts: np.ndarray):
        self._nodes = np.pad(counts.astype(np.int64), [(1, 0), (0, 0)])
        self._spans = [1 << level for level in range(len(counts).bit_length())]
        for span in self._spans:
            parents = self._nodes[2 * span :: 2 * span]
            parents += self._nodes[span :: 2 * span][: len(parents)]

    def sums_before(self, rows: np.ndarray) -> np.ndarray:
        sums = self._nodes[rows]
        while rows.any():
            rows = rows & (rows - 1)
            sums += self._nodes[rows]
        return sums

    def descend(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and sums of the longest prefix whose first-column sum does not exceed each target."""
        rows = np.zeros(len(targets), np.int64)
        sums = self._nodes[rows]
        for span in reversed(self._spans):
            candidate_sums = sums + self._nodes.take(rows + span, axis=0, mode="clip")
            can_advance = (rows + span < len(self._nodes)) & (
                candidate_sums[:, 0] <= targets
            )
            rows[can_advance] += span
            sums[can_advance] = candidate_sums[can_advance]
        return rows, sums


class BlockIndex:
    """Block-level index of unit and code point boundaries in the concatenated bytes of a batch of texts."""

    def __init__(self, texts: pa.Array, rule: UnitRule, block_bytes: int):
        self._offsets, content = as_bytes(texts)
        self._rule, self._block_bytes = rule, block_bytes
        # Each block includes the preceding byte. Trailing padding acts as an extra text that terminates the last one.
        padded = np.pad(content, (1, block_bytes - len(content) % block_bytes))
        self._blocks = np.lib.stride_tricks.sliding_window_view(
            padded, block_bytes + 1
        )[::block_bytes]
        batches = np.array_split(
            np.arange(len(self._blocks)), len(padded) // SLICE_BYTES + 1
        )
        self._tree = FenwickTree(
            np.concatenate(
                [
                    self._beginnings(batch).sum(axis=2, dtype=np.int32).T
                    for batch in batches
                ]
            )
        )

    def cut(self, hashes: np.ndarray) -> pa.Array:
        """Split each text using its two hashes. Return its unit count and prefix and middle lengths in code points."""
        unit_offsets, char_offsets = self._counts_before(self._offsets)
        n_units = np.diff(unit_offsets)
        start, end = (
            self._characters_before(unit_offsets[:-1] + split)
            for split in np.sort(hashes % (n_units + 1), axis=0)
        )
        return as_struct(
            n_units=n_units,
            prefix_chars=start - char_offsets[:-1],
            middle_chars=end - start,
        )

    def _counts_before(self, positions: np.ndarray) -> np.ndarray:
        block_ids, local_offsets = np.divmod(positions, self._block_bytes)
        is_before = np.arange(self._block_bytes) < local_offsets[:, None]
        return self._tree.sums_before(block_ids).T + (
            self._beginnings(block_ids) & is_before
        ).sum(axis=2)

    def _characters_before(self, unit_offsets: np.ndarray) -> np.ndarray:
        block_ids, prefix_sums = self._tree.descend(unit_offsets)
        is_unit_start, is_char_start = self._beginnings(block_ids)
        is_before = (
            is_unit_start.cumsum(axis=1) <= (unit_offsets - prefix_sums[:, 0])[:, None]
        )
        return prefix_sums[:, 1] + (is_char_start & is_before).sum(axis=1)

    def _beginnings(self, block_ids: np.ndarray) -> np.ndarray:
        """Return per-byte masks of unit starts and code point starts for the given blocks."""
        unique_ids, inverse = np.unique(block_ids, return_inverse=True)
        content = self._blocks[unique_ids]
        masks = np.stack(
            [
                rule(content[:, :-1], content[:, 1:])
                for rule in (self._rule, _is_character_start)
            ]
        )
        first_blocks, local_offsets = np.divmod(self._offsets, self._block_bytes)
        is_requested = np.isin(first_blocks, unique_ids)
        masks[
            0,
            unique_ids.searchsorted(first_blocks[is_requested]),
            local_offsets[is_requested],
        ] = True
        return masks.take(inverse, axis=1)


def _rearrange_text(
    text: Column, form: Column, splits: Column, sentinels: Sentinels
) -> Column:
    prefix = concat(lit(sentinels.prefix), left(text, splits.prefix_chars))
    middle = concat(
        lit(sentinels.middle),
        substr(text, splits.prefix_chars + 1, splits.middle_chars),
    )
    suffix = concat(
        lit(sentinels.suffix),
        substr(text, splits.prefix_chars + splits.middle_chars + 1),
    )
    return (
        when(form == "psm", concat(prefix, suffix, middle))
        .when(form == "spm", concat(suffix, prefix, middle))
        .otherwise(text)
    )
