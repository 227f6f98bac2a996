"""Exact token counts using a two-tier map-side lookup.

Byte-level BPE splits a text into pre-tokens and encodes each independently, so a count is a sum over pre-tokens. The
first tier is a broadcast hash table of token lengths for frequent pre-tokens. Misses are encoded through a per-worker
cache. Pre-tokens are never shuffled, and neither tier affects the result.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import Model

from tallyhouse.llm.sampling import sample_texts
from tallyhouse.llm.texts import apply_text_udf, readable
from tallyhouse.llm.tokenizing import MAX_CACHED_LENGTH, Cache, WorkerSingleton

# The pre-tokenization pattern of byte-level BPE.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level BPE maps bytes that are not visible Latin-1 characters to consecutive code points starting at 256.
BYTE_TO_UNICODE = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
# Anything except basic whitespace and Latin letters and symbols, whose categories are the same in all Unicode versions.
UNUSUAL_CHARACTER = r"[^\t\n\r\x20-\x7e\xa1-\u024f]"
# Context-independent pre-token boundaries: before whitespace, or between a letter or digit and a period or comma.
SAFE_SPLIT_PATTERN = re.compile(r"\S(?=[\t\n\r ])|[0-9A-Za-z\u4e00-\u9fa5](?=[.,。，])")
# Long texts are pre-tokenized in chunks of about this many characters.
STRETCH_CHARACTERS = 2**16


def with_token_count(
    docs: DataFrame,
    tokenizer_json: str,
    table_entries: int = 100_000,
    cache_entries: int = 1_000_000,
    sample_size: int = 2_000,
) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of the full text, without adding special tokens.

    A special token in the text counts as one token, and a null or empty text counts as zero. The first tier holds the
    ``table_entries`` most frequent pre-tokens in ``sample_size`` texts; the second holds ``cache_entries`` per worker.
    Long texts are chunked at pre-token boundaries. Raises ``ValueError`` for an unsupported tokenizer.
    """
    _require_byte_level(json.loads(tokenizer_json))
    length_table = build_token_length_table(
        sample_texts(docs, sample_size), tokenizer_json, table_entries
    )
    counter = WorkerSingleton(
        docs.sparkSession, TokenCounter, tokenizer_json, length_table, cache_entries
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter.get().count, texts.to_pylist()), pa.int64())

    return docs.withColumn("n_tokens", apply_text_udf(count_tokens, "bigint", "text"))


def build_token_length_table(
    sample: DataFrame, tokenizer_json: str, max_entries: int
) -> dict[str, int]:
    """Return token lengths for the most frequent short pre-tokens. One task streams ``sample``, so keep it bounded."""

    def build_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, frequencies = TokenCounter(tokenizer_json, {}, 0), Counter()
        for chunk in (
            part
            for batch in batches
            for text in batch.column(0)
            for part in _split_at_safe_boundaries(text.as_py())
        ):
            frequencies.update(counter.pre_tokens(chunk))
            if len(frequencies) > 8 * max_entries:
                frequencies = Counter(dict(frequencies.most_common(4 * max_entries)))
        top_pre_tokens = [
            pre_token
            for pre_token, _ in frequencies.most_common(max_entries)
            if len(pre_token) <= MAX_CACHED_LENGTH
        ]
        lengths = pa.array(map(counter.encoded_length, top_pre_tokens), pa.int32())
        yield pa.record_batch(
            {"pre_token": pa.array(top_pre_tokens, pa.string()), "length": lengths}
        )

    table = (
        sample.select(readable("text"))
        .coalesce(1)
        .mapInArrow(build_table, "pre_token string, length int")
        .toArrow()
    )
    return dict(zip(table["pre_token"].to_pylist(), table["length"].to_pylist()))


class TokenCounter:
    """Per-worker token counter backed by the two-tier lookup."""

    def __init__(
        self, tokenizer_json: str, length_table: Mapping[str, int], cache_entries: int
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = re.compile(
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._pattern = regex.compile(PRE_TOKEN_PATTERN)
        self._unusual = re.compile(UNUSUAL_CHARACTER)
        self._is_cut_alike = Cache(
            partial(_is_cut_alike, self._tokenizer), cache_entries
        )
        self.encoded_length = partial(_encoded_length, self._tokenizer.model)
        self._lengths = _FirstTierCache(
            length_table, Cache(self.encoded_length, cache_entries)
        )

    def count(self, text: str) -> int:
        parts = self._added.split(text)
        chunks = (chunk for part in parts for chunk in _split_at_safe_boundaries(part))
        return (
            len(parts)
            - 1
            + sum(
                sum(map(self._lengths.__getitem__, self.pre_tokens(chunk)))
                for chunk in chunks
            )
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Pre-tokenize with the regex, falling back to the slower tokenizer where their Unicode versions disagree."""
        if all(
            self._is_cut_alike[character]
            for character in set(self._unusual.findall(text))
        ):
            return self._pattern.findall(text)
        return _pre_tokenize(self._tokenizer, text)


class _FirstTierCache(dict):
    def __init__(self, length_table: Mapping[str, int], second_tier: Cache):
        super().__init__(length_table)
        self._second_tier = second_tier

    def __missing__(self, pre_token: str) -> int:
        return self._second_tier[pre_token]


def _split_at_safe_boundaries(text: str) -> Iterator[str]:
    """Split a text into consecutive chunks without changing its pre-tokenization."""
    start = 0
    while match := SAFE_SPLIT_PATTERN.search(text, start + STRETCH_CHARACTERS - 1):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def _encoded_length(model: Model, pre_token: str) -> int:
    return len(
        model.tokenize(pre_token.encode().decode("latin-1").translate(BYTE_TO_UNICODE))
    )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    return [
        text[start:end]
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


def _is_cut_alike(tokenizer: Tokenizer, character: str) -> bool:
    probe_text = character.join(["a", "1", "!", "\n", ""])
    return regex.findall(PRE_TOKEN_PATTERN, probe_text) == _pre_tokenize(
        tokenizer, probe_text
    )


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = config["added_tokens"]
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        not is_standard
        or is_context_sensitive
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        raise ValueError(
            "Token counts need a byte-level tokenizer that cuts the unchanged text by the usual pattern"
        )
