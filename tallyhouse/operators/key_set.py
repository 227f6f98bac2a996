"""Filter a large table to the rows affected by a change, without shuffling the other rows."""

from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull, lit

from tallyhouse.functions.sql import sql_name
from tallyhouse.operators.joins import (
    MAX_KEY_BYTES,
    estimate_hash_table_size_sql,
    join_lookup,
    with_join_hint,
)
from tallyhouse.session import materialize, coalesce_by_row_count

# Keys of these types tend to increase over time, so a min/max range filter skips most files.
RANGE_FILTER_TYPES = ("int", "bigint", "date")

# The Bloom filter is a table of indexed 64-bit words. Each key sets a few bits in one word.
WORD_BYTES = 16
BITS_SET_PER_KEY = 4
# The false positive rate is about 0.5% at KEYS_PER_WORD and 20% at MAX_KEYS_PER_WORD.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 16
# Cap the filter size, because every query that uses the filter collects it again.
MAX_WORDS = 2**17


class KeySet:
    """The distinct rows of ``keys``, materialized and measured once, used to filter tables with the same columns.

    Matching is null-safe. The key range is pushed down to the Parquet scan, and keys that fit in ``max_bytes`` are
    broadcast. Larger sets are broadcast as a Bloom filter capped by ``max_bytes`` and ``MAX_WORDS``, and only rows that
    pass it are shuffled for the exact match. Sets that would saturate the filter fall back to a regular join.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = MAX_KEY_BYTES):
        self.columns = keys.columns
        distinct_df = materialize(keys.distinct())
        range_cols = [
            (sql_name(name), dtype)
            for name, dtype in keys.dtypes
            if dtype in RANGE_FILTER_TYPES
        ]
        range_stats = (
            f"struct(STRING(min({name})), STRING(max({name})), any({name} IS NULL))"
            for name, _ in range_cols
        )
        self.count, size_bytes, *range_stats = distinct_df.selectExpr(
            "count(*)", estimate_hash_table_size_sql(distinct_df), *range_stats
        ).first()
        self._ranges = [
            _in_range(*column, *stats) for column, stats in zip(range_cols, range_stats)
        ]
        self._keys = coalesce_by_row_count(distinct_df, self.count)
        self._is_small = size_bytes <= max_bytes
        self._n_words = min(
            self.count // KEYS_PER_WORD + 1, max_bytes // WORD_BYTES, MAX_WORDS
        )

    def filter(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set."""
        keys = with_join_hint(self._keys, self._is_small)
        return join_lookup(
            self.candidates(df), keys, keys.columns, how="left_semi", nulls_match=True
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Approximate ``filter`` as closely as possible without a shuffle. A false positive key keeps all its rows."""
        return self.filter(df) if self._is_small else self.candidates(df)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that the range and Bloom filters cannot exclude, without a shuffle."""
        df = df.filter(reduce(and_, self._ranges, lit(self.count > 0)))
        if self._is_small or self.count > MAX_KEYS_PER_WORD * self._n_words:
            return df
        word_index, bitmask = self._place()
        return df.join(
            broadcast(self._words),
            expr(f"_word = {word_index} AND ({bitmask}) & ~_bits = 0"),
            "left_semi",
        )

    @cached_property
    def _words(self) -> DataFrame:
        word_index, bitmask = self._place()
        return materialize(
            self._keys.groupBy(expr(f"{word_index} AS _word")).agg(
                expr(f"bit_or({bitmask}) AS _bits")
            )
        )

    def _place(self) -> tuple[str, str]:
        """Return SQL expressions for a key's word index and bitmask in the Bloom filter."""
        key_hash = f"xxhash64({', '.join(f'try_cast({sql_name(name)} AS {dtype})' for name, dtype in self._keys.dtypes)})"
        bits = (
            f"shiftleft(1L, INT(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(BITS_SET_PER_KEY)
        )
        return (
            f"pmod(shiftright({key_hash}, {6 * BITS_SET_PER_KEY}), {self._n_words})",
            " | ".join(bits),
        )


def filter_by_keys(keys: KeySet | None, df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``, or all rows if ``keys`` is None."""
    return df if keys is None else keys.filter(df)


def _in_range(
    column: str,
    dtype: str,
    min_value: str | None,
    max_value: str | None,
    has_null: bool | None,
) -> Column:
    is_between = col(column).between(
        lit(min_value).cast(dtype), lit(max_value).cast(dtype)
    )
    return is_between | isnull(column) if has_null else is_between
