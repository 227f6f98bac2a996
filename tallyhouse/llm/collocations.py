"""Collocation extraction: find frequent, strongly associated word n-grams per language.

Most n-grams are rare, and shuffling them all as strings would cost many times the corpus size. Instead, texts are
hash-partitioned into chunks of a few megabytes and processed in two passes:

1. Each chunk sends four-byte fingerprints of its distinct n-grams, with their counts, to their hash partitions. Each
   partition merges them into a Misra-Gries summary whose capacity exceeds its total count divided by the threshold,
   so no frequent n-gram is lost. It returns a bitmask of candidate fingerprints to each chunk.
2. Each chunk emits strings only for the candidate n-grams and its unigrams, and the partitions sum the counts by
   phrase. A fingerprint collision only adds a false candidate; the final counts are exact.

Chunks and partitions grow in number with the corpus, not in size. Nothing is broadcast or collected.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    split,
    xxhash64,
)

from tallyhouse.functions.sql import sql_text
from tallyhouse.llm.misra_gries import MisraGriesSummary
from tallyhouse.llm.texts import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    Words,
    as_bytes,
    as_lists,
    as_numpy,
    from_bytes,
    hash_strings,
    mix64,
    readable,
)
from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.session import get_shuffle_partitions, store

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
CHUNK_BYTES = 8 * 2**20
# The top N per language is computed in stages. Each task merges the results of about this many buckets.
TOP_N_BUCKETS_PER_TASK = 256

CHUNK_KEY = ["chunk", "lang"]
FINGERPRINTS_SCHEMA = (
    "chunk int, lang string, part int, fingerprints binary, counts binary"
)
CANDIDATE_MASK_SCHEMA = "chunk int, lang string, part int, survives binary"
PHRASES_SCHEMA = "lang string, part int, phrases binary, counts binary"
COUNTS_SCHEMA = "lang string, phrase string, count bigint"


def find_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Return each ``phrase`` of two to ``max_words`` words that occurs at least ``min_count`` times in a ``lang``.

    Each row also has the phrase's ``count``, the language's ``n_words``, and the ``left_count``, ``right_count`` and
    ``score`` of its lowest-scoring two-way split. The score is floor(1,000,000 * count^2 / (left_count * right_count)),
    computed exactly. Ties go to the first split. A phrase is dropped if a longer frequent phrase contains it and
    accounts for at least ``subsumption_percent`` of its count. See ``frequent_phrases`` for tokenization rules.
    """
    counts = store(frequent_phrases(docs, min_count, max_words))
    phrases = counts.filter("contains(phrase, ' ')")
    width_sql = "size(split(phrase, ' '))"

    subphrases_sql = """flatten(transform(sequence(2, size(words) - 1), width ->
        transform(sequence(1, size(words) - width + 1), start -> array_join(slice(words, start, width), ' '))))"""
    long_phrases = phrases.withColumn("words", split("phrase", " ")).filter(
        "size(words) > 2"
    )
    subphrases = long_phrases.selectExpr(
        "lang", f"explode({subphrases_sql}) AS phrase", "count"
    )
    superphrase_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("holder_count")
    )
    is_subsumed = f"100 * holder_count >= {subsumption_percent} * count"
    retained_phrases = join_lookup(
        phrases,
        superphrase_counts,
        ["lang", "phrase"],
        how="left_anti",
        also=is_subsumed,
    )

    splits = retained_phrases.withColumn(
        "cut", expr(f"explode(sequence(1, {width_sql} - 1))")
    )
    part_counts = counts.filter(f"{width_sql} < {max_words}")
    for count_col, n_words_sql in (
        ("left_count", "cut"),
        ("right_count", f"cut - {width_sql}"),
    ):
        with_part = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {n_words_sql})")
        )
        splits = join_lookup(
            with_part,
            part_counts.toDF("lang", "part", count_col),
            ["lang", "part"],
            how="inner",
        ).drop("part")

    decimal_type = "DECIMAL(19, 0)"
    score_sql = f"(CAST(count AS {decimal_type}) * count * {SCORE_SCALE}) DIV (CAST(left_count AS {decimal_type}) * right_count)"
    weakest_split = expr(
        f"min(struct({score_sql} AS score, cut, left_count, right_count)) AS weakest"
    )
    scored = (
        splits.groupBy("lang", "phrase", "count")
        .agg(weakest_split)
        .select("lang", "phrase", "count", "weakest.*")
    )
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n_words")
    return join_lookup(
        scored.drop("cut"), broadcast_if_small(totals), ["lang"], how="inner"
    )


def select_top_collocations(collocations: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` per language with their ``rank``, by descending score and count, then by phrase bytes."""
    order = [desc("score"), desc("count"), "phrase"]
    candidates = collocations
    n_buckets = get_shuffle_partitions(collocations.sparkSession)
    while n_buckets > 1:
        bucketed = candidates.withColumn("heat", pmod(xxhash64("phrase"), n_buckets))
        candidates = top_n_per_group(bucketed, ["lang", "heat"], order, n).select(
            collocations.columns
        )
        n_buckets //= TOP_N_BUCKETS_PER_TASK
    return top_n_per_group(candidates, ["lang"], order, n, name="rank")


def frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``lang``, ``phrase`` and exact ``count`` for phrases of up to ``max_words`` words that meet ``min_count``.

    Words are split on spaces and tabs, A to Z are lowercased, and overlapping occurrences are all counted. The empty
    phrase holds a language's total word count. A null language becomes ``und``, and a null or empty text has no words.
    Every row is counted, including duplicates and rows without an id. Very long texts are split across chunks at
    ``PHRASE_DELIMITERS``.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    chunks, n_chunks = _assign_chunks(docs, chunk_bytes)
    counter = _PhraseCounter(
        min_count, max_words, part_bits=(n_chunks - 1).bit_length()
    )

    def repartition_messages(messages: DataFrame) -> DataFrame:
        return messages.repartitionById(2**counter.part_bits, "part")

    fingerprints = chunks.groupBy(CHUNK_KEY).applyInArrow(
        lambda chunk: counter.fingerprints(chunk), FINGERPRINTS_SCHEMA
    )
    candidate_masks = (
        repartition_messages(fingerprints)
        .groupBy("part")
        .applyInArrow(lambda group: counter.survivors(group), CANDIDATE_MASK_SCHEMA)
    )
    cogrouped = chunks.groupBy(CHUNK_KEY).cogroup(
        candidate_masks.repartition(n_chunks, *CHUNK_KEY).groupBy(CHUNK_KEY)
    )
    partial_counts = cogrouped.applyInArrow(
        lambda chunk, masks: counter.spell(chunk, masks), PHRASES_SCHEMA
    )
    return (
        repartition_messages(partial_counts)
        .groupBy("part", "lang")
        .applyInArrow(lambda group: counter.add_up(group), COUNTS_SCHEMA)
    )


def _assign_chunks(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``chunk``, ``lang``, ``text`` and ``copies``, and the number of chunks.

    Chunk assignment is a hash of the row's content, so both passes agree even if partitions are recomputed.
    """
    split_length = min(chunk_bytes, SLICE_BYTES)
    passage_pattern = sql_text(f"(?s).{{1,{split_length}}}+[^{PHRASE_DELIMITERS}]*+")
    passages_sql = f"IF(octet_length(text) > {split_length}, regexp_extract_all(text, {passage_pattern}, 0), array(text))"
    texts = docs.select("doc_id", "lang", readable("text").alias("text")).fillna(
        {"lang": UNKNOWN_LANGUAGE}
    )
    by_hash = texts.groupBy(xxhash64("doc_id", "text"))
    sizes = by_hash.agg(
        F.sum(octet_length("text")).alias("size"), count("*").alias("copies")
    )
    total_bytes, max_duplicate_bytes = sizes.selectExpr(
        "sum(size)", "max(size) FILTER (WHERE copies > 1)"
    ).first()
    if (max_duplicate_bytes or 0) > chunk_bytes:
        texts = texts.groupBy(texts.columns).agg(count("*").alias("copies"))
    else:
        texts = texts.withColumn("copies", lit(1).cast("bigint"))

    n_chunks = max(
        math.ceil((total_bytes or 0) / chunk_bytes),
        get_shuffle_partitions(docs.sparkSession),
    )
    chunks = texts.selectExpr(
        "doc_id",
        "lang",
        "copies",
        f"posexplode_outer({passages_sql}) AS (number, text)",
    ).selectExpr(
        f"INT(pmod(xxhash64(doc_id, number, text), {n_chunks})) AS chunk",
        "lang",
        "text",
        "copies",
    )
    return chunks.repartition(n_chunks, *CHUNK_KEY), n_chunks


@dataclass(frozen=True)
class _PhraseCounter:
    """Executor-side steps of phrase counting. A message is one row of packed data between a chunk and a partition.

    An n-gram's *key* is its partition id, in ``part_bits`` bits, followed by its fingerprint.
    """

    min_count: int
    max_words: int
    part_bits: int

    def fingerprints(self, chunk: pa.Table) -> pa.Table:
        """Count the chunk's n-gram fingerprints and pack them by partition.

        Counts are capped at ``min_count``: higher values add no information and would let a hot key skew a partition.
        """
        words, copies = _words(chunk)
        repeats = np.minimum(copies, self.min_count)
        keys = np.concatenate(
            [
                ngram_keys.repeat(repeats[starts])
                for _, starts, ngram_keys in self._ngrams(chunk, words)
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        counts = np.minimum(counts, self.min_count).astype(
            np.min_scalar_type(self.min_count)
        )
        bounds = self._bounds(keys)
        packed = {
            "fingerprints": _pack(keys.astype(np.uint32), bounds),
            "counts": _pack(counts, bounds),
        }
        return _build_messages(chunk.select(CHUNK_KEY), bounds, packed)

    def survivors(self, messages: pa.Table) -> pa.Table:
        """Return a bitmask for each of a partition's messages, marking the fingerprints that may be frequent."""
        fingerprints, bounds = _unpack(messages["fingerprints"], np.dtype(np.uint32))
        counts, _ = _unpack(messages["counts"], np.min_scalar_type(self.min_count))
        capacity = int(counts.sum(dtype=np.int64)) // self.min_count + 1
        batches = (
            slice(start, start + 4 * capacity)
            for start in range(0, len(counts), 4 * capacity)
        )
        summary = reduce(
            MisraGriesSummary.merge,
            (
                MisraGriesSummary.of(capacity, fingerprints[batch], counts[batch])
                for batch in batches
            ),
        )
        is_candidate = _might_contain(fingerprints, summary.may_reach(self.min_count))
        masks = [
            np.packbits(mask).tobytes() for mask in np.split(is_candidate, bounds[1:-1])
        ]
        return messages.select([*CHUNK_KEY, "part"]).append_column(
            "survives", pa.array(masks, pa.binary())
        )

    def spell(self, chunk: pa.Table, masks: pa.Table) -> pa.Table:
        """Emit text and counts for the chunk's words and candidate n-grams. The empty phrase holds its word total."""
        words, copies = _words(chunk)
        ngrams = list(self._ngrams(chunk, words))
        candidates = self._answered(
            np.concatenate([keys for _, _, keys in ngrams]), masks
        )
        phrases = [pa.array([""]), words.vocabulary]
        keys = [self._keys(hash_strings(strings)) for strings in phrases]
        counts = [
            copies.sum(keepdims=True),
            np.bincount(words.entries, copies).astype(np.int64),
        ]
        for width, starts, ngram_keys in ngrams:
            is_candidate = _might_contain(ngram_keys.astype(np.uint32), candidates)
            word_ids = {
                str(offset): words.entries[offset:][starts[is_candidate]]
                for offset in range(width)
            }
            occurrences = pa.table(
                {
                    **word_ids,
                    "count": copies[starts[is_candidate]],
                    "key": ngram_keys[is_candidate],
                }
            )
            ngram_counts = occurrences.group_by(
                [*word_ids], use_threads=False
            ).aggregate([("count", "sum"), ("key", "min")])
            word_columns = (
                words.vocabulary.take(ngram_counts[name].combine_chunks())
                for name in word_ids
            )
            phrases.append(pc.binary_join_element_wise(*word_columns, " "))
            keys.append(ngram_counts["key_min"].to_numpy())
            counts.append(ngram_counts["count_sum"].to_numpy())
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        bounds = self._bounds(keys[order])
        sorted_phrases = pa.concat_arrays(phrases).take(order)
        lines = pc.binary_join(as_lists(sorted_phrases, np.diff(bounds)), "\n")
        packed = {
            "phrases": _compress(lines),
            "counts": _compress(_pack(np.concatenate(counts)[order], bounds)),
        }
        return _build_messages(chunk.select(["lang"]), bounds, packed)

    def add_up(self, messages: pa.Table) -> pa.Table:
        """Sum the partial counts for one partition and language, and return the frequent phrases."""
        phrases = pc.split_pattern(
            _decompress(messages["phrases"]).cast(pa.string()), "\n"
        )
        counts, _ = _unpack(_decompress(messages["counts"]), np.dtype(np.int64))
        partial_counts = pa.table({"phrase": pc.list_flatten(phrases), "count": counts})
        totals = partial_counts.group_by("phrase", use_threads=False).aggregate(
            [("count", "sum")]
        )
        frequent = totals.filter(pc.greater_equal(totals["count_sum"], self.min_count))
        lang = pa.repeat(messages["lang"][0], len(frequent))
        return pa.table(
            {"lang": lang, "phrase": frequent["phrase"], "count": frequent["count_sum"]}
        )

    def _answered(self, keys: np.ndarray, masks: pa.Table) -> np.ndarray:
        """Return the fingerprints of the ``keys`` that the bitmasks mark as candidates."""
        unique_keys, _ = np.unique(keys, return_counts=True)
        is_candidate = np.zeros(len(unique_keys), bool)
        bounds = self._bounds(unique_keys)
        for partition_id, bits in zip(
            masks["part"].to_pylist(), masks["survives"].to_pylist()
        ):
            partition_mask = is_candidate[
                bounds[partition_id] : bounds[partition_id + 1]
            ]
            partition_mask[:] = np.unpackbits(
                np.frombuffer(bits, np.uint8), count=len(partition_mask)
            )
        return unique_keys[is_candidate].astype(np.uint32)

    def _ngrams(
        self, chunk: pa.Table, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the width, start indexes and keys of the n-grams for each width from two to ``max_words``."""
        [lang_hash] = hash_strings(pa.array([chunk["lang"][0]]))
        word_hashes = mix64(hash_strings(words.vocabulary) ^ lang_hash)[words.entries]
        hashes = word_hashes.copy()
        for offset in range(1, self.max_words):
            hashes *= GOLDEN_GAMMA
            hashes[:-offset] += word_hashes[offset:]
            starts = np.flatnonzero(words.rows[:-offset] == words.rows[offset:])
            yield offset + 1, starts, self._keys(hashes[starts])

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        hashes >>= np.uint64(32 - self.part_bits)
        return hashes.view(np.int64)

    def _bounds(self, sorted_keys: np.ndarray) -> np.ndarray:
        return sorted_keys.searchsorted(np.arange(2**self.part_bits + 1) << 32)


def _might_contain(fingerprints: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Test whether each fingerprint is in ``members``, with no false negatives and under 1% false positives."""
    bitmap = np.zeros(16 << len(members).bit_length(), np.uint8)
    np.bitwise_or.at(
        bitmap, members & (len(bitmap) - 1), 1 << (members >> 29).astype(np.uint8)
    )
    return (
        bitmap[fingerprints & (len(bitmap) - 1)]
        >> (fingerprints >> 29).astype(np.uint8)
        & 1
    ).view(bool)


def _build_messages(
    sender: pa.Table, bounds: np.ndarray, packed: Mapping[str, pa.Array]
) -> pa.Table:
    partition_ids = np.arange(len(bounds) - 1, dtype=np.int32)
    key_columns = {
        name: pa.repeat(sender[name][0], len(partition_ids))
        for name in sender.column_names
    }
    return pa.table({**key_columns, "part": partition_ids, **packed}).filter(
        np.diff(bounds) > 0
    )


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return from_bytes(bounds * values.itemsize, values).view(pa.binary())


def _unpack(packed: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    offsets, content = as_bytes(packed.combine_chunks())
    return content.view(dtype), offsets // dtype.itemsize


def _compress(values: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, values.view(pa.binary()).to_pylist()),
        pa.binary(),
    )


def _decompress(values: pa.ChunkedArray) -> pa.ChunkedArray:
    return pa.chunked_array(
        [list(map(zstandard.ZstdDecompressor().decompress, values.to_pylist()))],
        pa.binary(),
    )


def _words(chunk: pa.Table) -> tuple[Words, np.ndarray]:
    """Tokenize a chunk into ``Words`` with one row per delimited segment, and return each word's ``copies``."""
    translation_table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    translation_table[list(PHRASE_DELIMITERS.encode())] = ord("\n")
    offsets, content = as_bytes(chunk["text"].combine_chunks())
    segments = pc.split_pattern(from_bytes(offsets, translation_table[content]), "\n")
    words = Words.of(segments.flatten())
    return (
        words,
        chunk["copies"].to_numpy()[as_numpy(segments.value_parent_indices())][
            words.rows
        ],
    )
