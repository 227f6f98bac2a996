"""Language-independent text statistics."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyhouse.llm.texts import (
    Words,
    as_numpy,
    as_struct,
    hash_strings,
    mix64,
    apply_text_udf,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
SENTENCE_END_PATTERN = r"^[^.!?。]*[.!?。][\"'”’»)]*$"
REPEAT_WINDOW = 5
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_letter_words",
)


@dataclass(frozen=True)
class WordForms:
    """Orthographic features of each vocabulary word. ``shape`` is a hash of its case and non-letter characters."""

    chars: np.ndarray
    letters: np.ndarray
    digits: np.ndarray
    symbols: np.ndarray
    is_upper: np.ndarray
    ends_sentence: np.ndarray
    shape: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "WordForms":
        encoded = pc.replace_substring_regex(
            vocabulary, r"[\pL\pM]+", ""
        ).dictionary_encode()
        non_letters = encoded.dictionary
        codes = as_numpy(encoded.indices)
        n_chars = as_numpy(pc.utf8_length(vocabulary))
        n_letters = n_chars - as_numpy(pc.utf8_length(non_letters))[codes]
        is_upper = as_numpy(pc.utf8_is_upper(vocabulary)) & (n_letters > 1)
        case = np.select(
            [n_letters == 0, is_upper, as_numpy(pc.utf8_is_title(vocabulary))],
            [0, 1, 2],
            3,
        )
        return cls(
            n_chars,
            n_letters,
            as_numpy(pc.count_substring_regex(non_letters, r"\pN"))[codes],
            as_numpy(pc.count_substring_regex(non_letters, SYMBOL_PATTERN))[codes],
            is_upper,
            as_numpy(pc.match_substring_regex(non_letters, SENTENCE_END_PATTERN))[
                codes
            ],
            mix64(
                hash_strings(pc.replace_substring_regex(non_letters, r"\pN+", "0"))[
                    codes
                ]
                + case.astype(np.uint64)
            ),
        )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the counts in ``STATISTICS``. All counts are 0 for a null text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts the words in any five-word window that occurs more than once in the text,
    including the first occurrence.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        forms = WordForms.of(words.vocabulary)
        return as_struct(
            n_words=words.per_row,
            word_chars=words.total_by_entry(forms.chars),
            n_symbols=words.total_by_entry(forms.symbols),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=words.total(is_repeated(words)),
            n_upper_words=words.total_by_entry(forms.is_upper),
            n_letter_words=words.total_by_entry(forms.letters > 0),
        )

    return apply_text_udf(
        compute_statistics,
        f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>",
        text,
    )


def is_repeated(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    hashes, n_remaining = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(n_remaining >= REPEAT_WINDOW)
    salted_hashes = (
        hashes[starts]
        ^ mix64(np.arange(len(words.per_row), dtype=np.uint64))[words.rows[starts]]
    )
    repeated_starts = starts[pd.Index(salted_hashes).duplicated(keep=False)]
    repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        repeated[repeated_starts + offset] = True
    return repeated


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    encoded = lines.flatten().filter(is_non_blank).dictionary_encode()
    rows = as_numpy(pc.list_parent_indices(lines).filter(is_non_blank))
    is_duplicate = pd.Index(
        rows * len(encoded.dictionary) + as_numpy(encoded.indices)
    ).duplicated()
    return np.bincount(rows[is_duplicate], minlength=len(texts))
