"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled by a reference text stored as a suffix automaton. A document is greedily parsed from left to
right into the longest phrases found in the reference. Encoding a phrase costs log2(reference length) bits, and the
language with the lowest total cost is predicted. Case is ignored, and each run of non-letters collapses to one space.

Texts are parsed exactly and in full, regardless of alphabet. Only the training sample is shuffled.
"""

import unicodedata
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, left, length, lit

from tallyhouse.llm.sampling import sample_texts_by
from tallyhouse.llm.suffix_automaton import FOREIGN, STUCK, Automaton
from tallyhouse.llm.texts import as_struct, apply_text_udf, readable

UNDETERMINED = "und"
SPACE = ord(" ")
# Blocks are parsed together in vectorized batches, and long texts are processed in sequential chunks. Automaton state
# carries across both block and chunk boundaries, so neither size affects the result.
BLOCK_CHARS = 256
STRETCH_CHARS = 2**20
# An out-of-vocabulary (OOV) character must be encoded as a full code point.
FOREIGN_BITS = 21
# The cost difference in bits that makes one language e times as likely as another.
BITS_PER_NAT = 8


def learn_references(
    labelled: DataFrame,
    sample_size: int = 128,
    max_language_chars: int = 2**16,
    max_total_chars: int = 2**20,
) -> dict[str, str]:
    """Build a reference text for each non-null ``lang`` whose texts contain at least one letter.

    Randomly samples ``sample_size`` distinct texts and concatenates as many whole texts as fit in
    ``max_language_chars`` or an equal share of ``max_total_chars``, whichever is smaller. This bounds the model size,
    as the automata use about 100 bytes per character. Texts longer than an eighth of the budget are added last,
    shortest first. A text is truncated only if none of the language's sampled texts fits.
    """
    n_languages = labelled.agg(count_distinct("lang")).first()[0]
    char_budget = max(
        min(max_language_chars, max_total_chars // max(n_languages, 1)), 1
    )
    sample = sample_texts_by(
        labelled.filter(col("text").rlike(r"\p{L}")), "lang", sample_size
    )
    window = Window.partitionBy("lang").orderBy(
        greatest(length("text"), lit(char_budget // 8)), "draw"
    )
    text = left(readable("text"), lit(char_budget))
    with_running_total = sample.select(
        "lang", "draw", text, F.sum(length(text)).over(window).alias("filled")
    )
    rows = sorted(with_running_total.filter(col("filled") <= char_budget).collect())
    return {
        lang: " ".join(row[2] for row in group)
        for lang, group in groupby(rows, lambda row: row[0])
    }


def with_language(docs: DataFrame, references: Mapping[str, str]) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the text.

    The score is the predicted language's probability times the fraction of letters found in its reference. Ties are
    broken by language name. Null texts and texts without letters get ``und`` and 0, as do all texts if ``references``
    is empty.
    """
    if not references:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    predictions = docs.withColumn(
        "score", _predict_language(docs.sparkSession, references)
    )
    return predictions.withColumns(
        {"lang_pred": col("score.lang_pred"), "score": col("score.score")}
    )


def keep_identified(
    docs: DataFrame, references: Mapping[str, str], min_score: float = 0.5
) -> DataFrame:
    """Keep documents with a language score of at least ``min_score``, or all documents if ``references`` is empty."""
    return (
        docs.filter(
            _predict_language(docs.sparkSession, references)["score"] >= min_score
        )
        if references
        else docs
    )


def build_automaton(reference: str) -> Automaton:
    return Automaton.of(_normalize_texts([f" {reference}"])[0])


def cross_parse(
    texts: Sequence[str], automata: Sequence[Automaton]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return phrase counts (including OOV characters) and OOV counts per text and automaton, and letters per text."""
    states = np.full((len(texts), len(automata)), STUCK, np.uint64)
    code_points, lengths, n_letters = _normalize_texts(
        [f" {text}" if len(text) <= STRETCH_CHARS else " " for text in texts]
    )
    counts, _ = _parse(code_points, lengths, automata, states)
    for row, text in enumerate(texts):
        if len(text) > STRETCH_CHARS:
            counts[:, row : row + 1], n_letters[row] = _parse_long_text(
                text, automata, states[:1]
            )
    return counts[0], counts[1], n_letters


def _parse_long_text(
    text: str, automata: Sequence[Automaton], states: np.ndarray
) -> tuple[np.ndarray, int]:
    """Parse one text in chunks and return its parse and letter counts. Partial blocks carry over to the next chunk."""
    counts = 0
    n_letters = 0
    buffer = np.array([SPACE], np.uint32)
    for start in range(0, len(text), STRETCH_CHARS):
        # The preceding character determines whether the chunk's leading space is kept or collapsed.
        prev_char = text[start - 1] if start else " "
        code_points, _, [n_chunk_letters] = _normalize_texts(
            [prev_char + text[start : start + STRETCH_CHARS]]
        )
        n_letters = n_letters + n_chunk_letters
        buffer = np.append(buffer, code_points[1:])
        n_ready = len(buffer) - len(buffer) % BLOCK_CHARS * (
            start + STRETCH_CHARS < len(text)
        )
        if n_ready:
            chunk_counts, states = _parse(
                buffer[:n_ready], np.array([n_ready]), automata, states
            )
            counts = counts + chunk_counts
            buffer = buffer[n_ready:]
    return counts, n_letters


def _parse(
    code_points: np.ndarray,
    lengths: np.ndarray,
    automata: Sequence[Automaton],
    states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase and OOV character counts, and the state after the last block, per text and automaton."""
    n_blocks = -(-lengths // BLOCK_CHARS)
    first_blocks = np.cumsum(n_blocks) - n_blocks
    padding = n_blocks * BLOCK_CHARS - lengths
    padded = np.zeros(n_blocks.sum() * BLOCK_CHARS, code_points.dtype)
    padded[
        np.tile([True, False], len(lengths)).repeat(
            np.column_stack([lengths, padding]).ravel()
        )
    ] = code_points
    blocks = np.ascontiguousarray(padded.reshape(-1, BLOCK_CHARS).T)

    counts = np.zeros((2, len(lengths), len(automata)), np.int64)
    states = states.copy()
    for i, automaton in enumerate(automata):
        symbols = automaton.symbols(blocks)
        n_phrases, end_states = automaton.parse(symbols, first_blocks, states[:, i])
        states[:, i] = end_states[first_blocks + n_blocks - 1]
        counts[:, :, i] = (
            np.add.reduceat(
                [n_phrases, (symbols == FOREIGN).sum(axis=0)], first_blocks, axis=1
            )
            - padding
        )
    return counts, states


def _predict_language(spark: SparkSession, references: Mapping[str, str]) -> Column:
    languages = np.array([*sorted(references), UNDETERMINED], dtype=object)
    broadcast_automata = spark.sparkContext.broadcast(
        [tuple(build_automaton(references[lang])) for lang in languages[:-1]]
    )

    def predict(texts: pa.Array) -> pa.Array:
        automata = [Automaton(*fields) for fields in broadcast_automata.value]
        n_phrases, n_oov, n_letters = cross_parse(texts.to_pylist(), automata)
        bits = (n_phrases - n_oov) * np.log2(
            [automaton.n_chars + 2 for automaton in automata]
        ) + n_oov * FOREIGN_BITS
        rows = np.arange(len(texts))
        best = bits.argmin(axis=1)
        probability = 1 / np.exp((bits[rows, best, None] - bits) / BITS_PER_NAT).sum(
            axis=1
        )
        coverage = np.clip(
            (n_letters - n_oov[rows, best]) / np.maximum(n_letters, 1), 0, 1
        )
        return as_struct(
            lang_pred=languages[np.where(n_letters > 0, best, -1)],
            score=probability * coverage,
        )

    return apply_text_udf(predict, "struct<lang_pred: string, score: double>", "text")


def _normalize_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize non-empty texts. Return code points, lengths and letter counts (excluding each first character)."""
    raw = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *map(len, texts[:-1])])
    alphabet = np.flatnonzero(np.bincount(raw))
    char_map = np.full(alphabet[-1] + 1, SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code_point in alphabet.tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    code_points = char_map[raw]
    letter_mask = is_letter[raw]
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    keep_mask[starts], letter_mask[starts] = True, False
    return code_points[keep_mask], *(
        np.add.reduceat(mask, starts, dtype=np.int64)
        for mask in (keep_mask, letter_mask)
    )
