"""Single-letter checksums.

Each character's value is its code point minus 96, so ``a`` is 1 and ``z`` is 26, and the sum wraps around the
alphabet. Input is not validated: a sum below 1 gives a character before ``a``. With no values to sum, the checksum is
``z``; an empty string counts as one character with code point 0. Checksums are order-independent.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, char, coalesce, lit

ALPHABET_SIZE = 26
LETTER_CODE_OFFSET = ord("a") - 1
EMPTY_CHECKSUM = "z"
# Approximate number of bytes to decode at a time, so that the code points fit in the CPU cache.
DECODE_BATCH_BYTES = 2**18


def letters_checksum(letter: Column) -> Column:
    """Aggregate the first character of each non-null value into a checksum."""
    return _to_checksum_letter(F.sum(F.ascii(letter) - LETTER_CODE_OFFSET))


def text_checksum(text: str) -> Column:
    """Compute the checksum of all characters in a string.

    Splitting a string in Spark allocates an object per character; summing over Arrow batches is several times faster.
    """
    return _to_checksum_letter(arrow_udf(_sum_char_values, "bigint")(text))


def register_checksums(spark: SparkSession) -> None:
    """Offer ``checksum_letters(array)``, ``checksum_text(text)`` and ``checksum_texts(array)`` to SQL users."""

    def checksum_sql(letters: str) -> str:
        merge = f"(worth, letter) -> coalesce(coalesce(worth, 0) + ascii(letter) - {LETTER_CODE_OFFSET}, worth)"
        finish = (
            f"worth -> char({LETTER_CODE_OFFSET + 1} + (worth - 1) % {ALPHABET_SIZE})"
        )
        return f"coalesce(aggregate({letters}, BIGINT(NULL), {merge}, {finish}), '{EMPTY_CHECKSUM}')"

    text_checksum_sql = checksum_sql("split(text, '')")
    definitions = {
        "checksum_letters(letters ARRAY<STRING>)": checksum_sql("letters"),
        "checksum_text(text STRING)": text_checksum_sql,
        "checksum_texts(texts ARRAY<STRING>)": checksum_sql(
            f"transform(texts, text -> {text_checksum_sql})"
        ),
    }
    for signature, body in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}"
        )


def _to_checksum_letter(total: Column) -> Column:
    return coalesce(
        char(LETTER_CODE_OFFSET + 1 + (total - 1) % ALPHABET_SIZE), lit(EMPTY_CHECKSUM)
    )


def _sum_char_values(texts: pa.Array) -> pa.Array:
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // DECODE_BATCH_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return pa.concat_arrays(
        [
            _sum_slice_char_values(texts[start:stop])
            for start, stop in pairwise(boundaries)
        ]
    )


def _sum_slice_char_values(texts: pa.Array) -> pa.Array:
    """Decode the slice's buffer in one pass and sum the character values of each string."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [filled.offset, filled.offset + len(filled)]
    ].tolist()
    code_points = np.frombuffer(
        str(data[start:stop], "utf-8").encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(filled).to_numpy()
    sums = np.zeros(len(texts), np.int64)
    sums[lengths > 0] = np.add.reduceat(
        code_points, (np.cumsum(lengths) - lengths)[lengths > 0], dtype=np.int64
    )
    return pa.array(
        sums - LETTER_CODE_OFFSET * np.maximum(lengths, 1),
        mask=texts.is_null().to_numpy(zero_copy_only=False),
    )
