"""Find short benchmark items in long documents using size-partitioned MinHash containment search.

An item has leaked into a document if the document contains at least a given fraction of the item's word shingles.
Their Jaccard similarity is still tiny, so a single signature length would find nothing. As in LSH Ensemble (Zhu et
al., 2016), the sets are partitioned by size, and the search is tuned for each partition:

- Items are partitioned by powers of two. A partition's bottom-k MinHash signature is longer than the number of
  shingles that a leak of its largest item may omit, so every leak overlaps the signature and none is missed.
- Documents are partitioned by which item partitions they are large enough to contain. A document's signature is its
  lowest hashes, up to the maximum value in those partitions' signatures, so it grows with the document.

Signatures are joined on hash value. Duplicate items are searched once, and template shingles shared by many items are
excluded from signatures when enough other shingles remain. A pair with enough hits is verified by a join on all the
item's shingles, so even a document containing a whole benchmark is read only twice. Only Spark expressions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    size,
    sort_array,
    xxhash64,
)

from tallyhouse.functions.sql import sql_let, sql_text
from tallyhouse.llm.texts import UNSPACED_SCRIPT_RANGES
from tallyhouse.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    join_many_to_many,
    join_lookup,
)
from tallyhouse.operators.key_set import KeySet
from tallyhouse.session import materialize_and_coalesce, materialize, store

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Signature length beyond the number of shingles a leak may omit, so one common phrase does not produce a candidate.
EXTRA_SIGNATURE_HITS = 2
# Shingles in more items than this are treated as template text. This affects which pairs are verified, not the result.
TEMPLATE_ITEMS = 16
# Broadcast threshold for the item signatures. Above it, document hashes are prefiltered against the signature values
# and joined with a shuffle.
MAX_INDEX_BYTES = 32 * 2**20

DIGEST_EXPR = "xxhash64(text) AS digest"
DOCUMENT_KEY = ["doc_id", "digest"]


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each pair whose shingle containment meets ``threshold``.

    Words are runs of letters and digits, or single characters in scripts without spaces. Matching is case-insensitive.
    An item shorter than one shingle matches only if all its words appear consecutively. Texts that are null or have no
    words never match. Duplicate documents and items are counted once.
    """
    shingle_sets = _build_shingle_sets(items, shingle_words)
    leaks = materialize(
        _match_benchmark_items(docs, shingle_sets, threshold, shingle_words)
    )
    return join_many_to_many(
        leaks, shingle_sets.select("item", "item_id"), ["item"]
    ).select("doc_id", "item_id", "containment")


def flag_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``containment`` per row.

    The last two are null for a clean document. Ties on containment go to the lowest item id.
    """
    shingle_sets = _build_shingle_sets(items, shingle_words)
    item_lookup = shingle_sets.groupBy("item").agg(
        count("*").alias("copies"), expr("min(struct(item_id)).item_id AS item_id")
    )
    by_document = (
        join_lookup(
            _match_benchmark_items(docs, shingle_sets, threshold, shingle_words),
            item_lookup,
            ["item"],
            how="inner",
        )
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.sum("copies").alias("n_items"),
            expr("min(struct(-containment, item_id, containment)) AS best"),
        )
    )
    return join_lookup(
        docs.selectExpr("doc_id", DIGEST_EXPR),
        by_document,
        DOCUMENT_KEY,
        nulls_match=True,
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id AS item_id",
        "best.containment AS containment",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    shingle_sets = _build_shingle_sets(items, shingle_words)
    contaminated_keys = broadcast_if_small(
        _match_benchmark_items(docs, shingle_sets, threshold, shingle_words)
        .select(DOCUMENT_KEY)
        .distinct()
    )
    keyed_docs = docs.selectExpr("struct(*) AS row", "doc_id", DIGEST_EXPR)
    return join_lookup(
        keyed_docs, contaminated_keys, DOCUMENT_KEY, how="left_anti", nulls_match=True
    ).select("row.*")


def _match_benchmark_items(
    docs: DataFrame, shingle_sets: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each distinct pair of a document and an ``item`` it contains, with the ``containment``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    widths = shingle_sets.agg(sort_array(collect_set("width"))).first()[0] or [
        shingle_words
    ]
    texts = docs.selectExpr("doc_id", DIGEST_EXPR, "text")
    shingles_sql = _shingles_sql(*widths)
    items = store(_build_item_signatures(shingle_sets, threshold))
    candidates = (
        _count_signature_hits(texts, items, shingles_sql)
        .filter("count >= needed_hits")
        .select(*DOCUMENT_KEY, "item")
    )
    return _verify_candidates(
        materialize_and_coalesce(candidates), texts, items, shingles_sql
    )


def _count_signature_hits(
    texts: DataFrame, items: DataFrame, shingles_sql: str
) -> DataFrame:
    """Return the ``count`` of shared signature hashes for each document-item pair that has any."""
    partitions = (
        items.groupBy("partition")
        .agg(F.min("needed"), F.max(array_max("signature")))
        .collect()
    )
    upper_bounds_sql = "".join(
        f", IF(size(hashes) >= {min_overlap}, {max_hash}L, NULL)"
        for _, min_overlap, max_hash in partitions
    )
    signature_sql = sql_let(
        "ceiling",
        f"greatest(BIGINT(NULL), NULL{upper_bounds_sql})",
        "filter(hashes, hash -> hash <= ceiling)",
    )
    signatures = texts.selectExpr(
        *DOCUMENT_KEY,
        f"explode(array_distinct({sql_let('hashes', shingles_sql, signature_sql)})) AS hash",
    )
    index = items.selectExpr("explode(signature) AS hash", "item", "needed_hits")
    if is_broadcastable(index, MAX_INDEX_BYTES):
        index = broadcast(index)
    else:
        signatures = KeySet(index.select("hash")).filter(signatures)
    return (
        join_lookup(signatures, index, ["hash"], how="inner")
        .groupBy(*DOCUMENT_KEY, "item", "needed_hits")
        .count()
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, shingles_sql: str
) -> DataFrame:
    """Keep pairs that share enough shingles. Only document shingles found in a candidate item are shuffled."""
    item_shingles = join_lookup(candidates, items, ["item"], how="inner").selectExpr(
        *DOCUMENT_KEY, "item", "needed", "size", "explode(shingles) AS hash"
    )
    candidate_keys = broadcast_if_small(candidates.select(DOCUMENT_KEY).distinct())
    doc_shingles = join_lookup(
        texts, candidate_keys, DOCUMENT_KEY, how="left_semi", nulls_match=True
    ).selectExpr(*DOCUMENT_KEY, f"explode({shingles_sql}) AS hash")
    filtered_shingles = (
        KeySet(item_shingles.select("hash")).filter(doc_shingles).distinct()
    )
    return (
        join_lookup(
            item_shingles,
            filtered_shingles,
            [*DOCUMENT_KEY, "hash"],
            how="left_semi",
            nulls_match=True,
        )
        .groupBy(*DOCUMENT_KEY, "item", "needed", "size")
        .count()
        .filter("count >= needed")
        .selectExpr(*DOCUMENT_KEY, "item", "count / size AS containment")
    )


def _build_shingle_sets(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``item_id`` with its sorted ``shingles`` and their ``width``. Equal sets share an ``item`` key."""
    shingled = items.selectExpr(
        "item_id", f"{_item_shingles_sql(shingle_words)} AS cut"
    )
    shingle_sets = shingled.selectExpr(
        "item_id", "cut.width", "sort_array(array_distinct(cut.hashes)) AS shingles"
    )
    return store(
        shingle_sets.distinct().withColumn("item", xxhash64("shingles"))
    ).filter("size(shingles) > 0")


def _build_item_signatures(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Build each item's ``signature`` and match thresholds.

    A leak contains at least ``needed`` of the item's ``shingles``, and therefore ``needed_hits`` of its signature.
    """
    items = shingle_sets.select("item", "shingles").distinct()
    item_shingles = items.selectExpr("item", "explode(shingles) AS hash")
    templates = (
        join_lookup(
            item_shingles,
            item_shingles.groupBy("hash").count().filter(col("count") > TEMPLATE_ITEMS),
            ["hash"],
            how="inner",
        )
        .groupBy("item")
        .agg(expr("sort_array(collect_list(struct(count, hash))).hash AS template"))
    )
    partition_length_sql = f"INT(floor((1 - {threshold}BD) * shiftleft(1, partition))) + {EXTRA_SIGNATURE_HITS}"
    length_sql = f"greatest(least({partition_length_sql}, size - size(template)), size - needed + 1)"
    return (
        join_lookup(items, templates, ["item"])
        .withColumns(
            {"size": size("shingles"), "template": coalesce("template", array())}
        )
        .withColumn("needed", expr(f"INT(ceil({threshold}BD * size))"))
        .withColumn("partition", expr("length(bin(size - 1))"))
        .withColumn(
            "signature",
            expr(
                f"slice(concat(array_except(shingles, template), template), 1, {length_sql})"
            ),
        )
        .withColumn("needed_hits", expr("size(signature) - (size - needed)"))
    )


def _shingles_sql(*widths: int) -> str:
    """Build SQL that hashes every word shingle in ``text`` for each of the given widths."""
    return _bind_word_hashes_sql(
        f"concat({', '.join(map(_window_hashes_sql, widths))})"
        if len(widths) > 1
        else _window_hashes_sql(*widths)
    )


def _item_shingles_sql(width: int) -> str:
    """Like ``_shingles_sql``, but also return the ``width``. A shorter text becomes a single narrower shingle."""
    cases = (
        f"WHEN size(words) >= {n} THEN struct({n} AS width, {_window_hashes_sql(n)} AS hashes)"
        for n in range(width, 0, -1)
    )
    return _bind_word_hashes_sql(f"CASE {' '.join(cases)} END")


def _bind_word_hashes_sql(body_sql: str) -> str:
    """Bind ``words`` to the word hashes of ``text`` in ``body_sql``. Uppercasing also maps German sharp s to SS."""
    unspaced_pattern = sql_text(
        f"[{UNSPACED_SCRIPT_RANGES[0]}-{UNSPACED_SCRIPT_RANGES[-1]}&&[{UNSPACED_SCRIPT_RANGES}]]"
    )
    normalized_sql = (
        f"regexp_replace(upper(coalesce(text, '')), {unspaced_pattern}, ' $0 ')"
    )
    word_hashes_sql = f"transform(regexp_extract_all({normalized_sql}, {sql_text(WORD_PATTERN)}, 0), word -> xxhash64(word))"
    return sql_let("words", word_hashes_sql, body_sql)


def _window_hashes_sql(width: int) -> str:
    window_sql = ", ".join(f"words[start + {offset}]" for offset in range(width))
    return f"transform(slice(words, 1, greatest(size(words) - {width - 1}, 0)), (word, start) -> xxhash64({window_sql}))"
