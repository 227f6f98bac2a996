"""Batch-encode texts to token ids within one worker, matching the tokenizer's output exactly."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tallyhouse.llm.texts import Words, iter_text_chunks
from tallyhouse.llm.tokenizing import PackedCache

TOKEN_DTYPE = np.dtype("<u4")

# A plain word is a stem made of LETTERS, optionally followed by PUNCTUATION.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = '.,;:!?)"#$%&*'
# Per-word encoding is enabled only if it matches the tokenizer's output on this text.
PROBE_TEXT = f" Two words,\t12 34\r\n! ?\x0b's\x0c. {LETTERS}{PUNCTUATION} " + " ".join(
    map("".join, zip(LETTERS, PUNCTUATION * 10))
)
STEMS_PER_CALL = 512
# Larger slices have a lower proportion of distinct words, so they need fewer cache lookups overall.
SLICE_BYTES = 2 * 2**20


class Encoder:
    """Encode each text to token ids, packed as ``TOKEN_DTYPE`` bytes.

    If the tokenizer ignores case and whitespace and uses an end-of-word suffix, each word is encoded only once. The
    stem and punctuation of a plain word are cached separately, and uncached stems go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode_whole = lambda text: _encode_text(tokenizer, text).tobytes()
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(word_suffix and tokenizer.pre_tokenizer)
        if self._by_word:
            self._known = PackedCache(cache_bytes)
            self._spelling = {
                ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
                for letter in LETTERS
            }
            self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in tokenizer.get_vocab().items()
                    if token.endswith(word_suffix)
                ]
            ] = True
            self._model = Tokenizer(tokenizer.model)
            self._model.pre_tokenizer = WhitespaceSplit()
            self._by_word = list(self.encode(pa.array([PROBE_TEXT]))) == [
                self._encode_whole(PROBE_TEXT)
            ]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        if not self._by_word:
            return (self._encode_whole(text.as_py()) for text in texts)
        encoded_parts = (
            pair
            for chunk, rows in iter_text_chunks(texts, SLICE_BYTES)
            for pair in zip(rows, self._encode_by_word(chunk))
        )
        return (
            b"".join(ids for _, ids in group)
            for _, group in groupby(encoded_parts, itemgetter(0))
        )

    def _encode_by_word(self, texts: pa.Array) -> Iterator[bytes]:
        words = Words.of(texts)
        suffixes = pc.utf8_ltrim(words.vocabulary, LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, PUNCTUATION), "")
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, PUNCTUATION)), ""
        )
        remainders = pc.if_else(is_plain, suffixes, words.vocabulary)
        encoded = pc.binary_join_element_wise(
            self._look_up(stems, self._encode_stems),
            self._look_up(remainders, lambda misses: map(self._encode_whole, misses)),
            b"",
        )
        _, offsets, buffer = encoded.take(words.entries).buffers()
        bounds = np.frombuffer(offsets, np.int32)[
            np.append(0, np.cumsum(words.per_row))
        ].tolist()
        return (buffer[start:stop].to_pybytes() for start, stop in pairwise(bounds))

    def _look_up(
        self,
        strings: pa.Array,
        encode_misses: Callable[[Sequence[str]], Iterable[bytes]],
    ) -> pa.Array:
        dict_encoded = strings.dictionary_encode()
        return self._known.look_up(dict_encoded.dictionary, encode_misses).take(
            dict_encoded.indices
        )

    def _encode_stems(self, stems: Sequence[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(stems), STEMS_PER_CALL):
            ids = _encode_text(
                self._model,
                " ".join(stems[batch_start : batch_start + STEMS_PER_CALL]).translate(
                    self._spelling
                ),
            )
            buffer, end_offsets = ids.tobytes(), TOKEN_DTYPE.itemsize * (
                np.flatnonzero(self._ends_word[ids]) + 1
            )
            yield from (
                buffer[start:stop]
                for start, stop in pairwise([0, *end_offsets.tolist()])
            )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_DTYPE,
    )
