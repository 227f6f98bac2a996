"""Extract word shingles (n-grams) from texts as 64-bit hashes."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.texts import (
    GOLDEN_GAMMA,
    Words,
    hash_strings,
    mix64,
    iter_text_chunks,
)


def count_shingles(
    texts: pa.Array, shingle_size: int, normalize: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their counts, and the number of distinct shingles per text.

    ``normalize`` is applied to the text first. A text shorter than ``shingle_size`` words yields one shingle, or none
    if it has no words. Long texts are tokenized in chunks, so only their word hashes are ever held in memory in full.
    """
    hashes = []
    n_words = np.zeros(len(texts), np.int64)
    for chunks, rows in iter_text_chunks(texts):
        words = Words.of(normalize(chunks))
        hashes.append(hash_strings(words.vocabulary)[words.entries])
        np.add.at(n_words, rows, words.per_row)

    padding = np.where(n_words > 0, np.maximum(shingle_size - n_words, 0), 0)
    hashes = np.insert(
        np.concatenate(hashes), np.repeat(np.cumsum(n_words), padding), 0
    )
    shingles = hashes.copy()
    for shift in range(1, shingle_size):
        shingles *= GOLDEN_GAMMA
        shingles[:-shift] += hashes[shift:]
    del hashes
    text_ends = np.cumsum(n_words + padding)[n_words > 0]
    shingles = mix64(
        np.delete(shingles, (text_ends[:, None] - np.arange(1, shingle_size)).ravel())
    )

    offsets = np.append(
        0, np.cumsum(np.maximum(n_words + padding - shingle_size + 1, 0))
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.diff(run_starts.searchsorted(offsets)),
    )
