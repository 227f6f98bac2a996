"""A weakly supervised text quality classifier that needs no manual labels.

1. Overlapping heuristic labelling functions vote on every document, and Spark counts each vote pattern.
2. Expectation-maximisation (EM) estimates each function's confusion matrix from those counts (Dawid and Skene, 1979).
   This gives each function's accuracy and the posterior probability of prose for each vote pattern.
3. The posteriors are used as soft labels to train a linear model on the hashed features of a bounded sample.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.linear import fit_logistic, softmax
from tallyhouse.llm.sampling import sample_texts
from tallyhouse.llm.statistics import WordForms, is_repeated
from tallyhouse.llm.texts import (
    UNSPACED_SCRIPT_RANGES,
    Words,
    as_lists,
    as_struct,
    hash_strings,
    mix64,
    apply_text_udf,
    repeat_with_ordinals,
)

JUNK, PROSE, ABSTAIN = 0, 1, 2
# Pseudo-counts added for each labelling function, indexed by true class and then by vote (junk, prose).
# They prevent label switching and keep a corpus without junk from being split into two classes.
PRIOR_VOTES = np.array([[2.0, 2.0], [0.1, 20.0]])
# Additive smoothing: every text gets this many extra words, scored halfway between prose and junk.
NEUTRAL_WORDS = 2


class LabellingFunction(NamedTuple):
    """Votes prose at or beyond ``prose_from``, votes junk at or beyond ``junk_from``, and abstains in between."""

    prose_from: float
    junk_from: float

    def vote(self, ratios: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return one vote per text. Shorter texts need a more extreme ratio, and texts with no words get no vote."""
        scaled = (ratios - self.prose_from) / (self.junk_from - self.prose_from)
        junk_scores = (n_words * scaled + NEUTRAL_WORDS / 2) / (n_words + NEUTRAL_WORDS)
        return np.select([junk_scores <= 0, junk_scores >= 1], [PROSE, JUNK], ABSTAIN)


# Each function thresholds the fraction of a text's words, or of their characters, that have the named property.
LABELLING_FUNCTIONS = {
    "plain": LabellingFunction(0.7, 0.55),
    "with_letters": LabellingFunction(0.8, 0.6),
    "with_symbols": LabellingFunction(0.05, 0.25),
    "upper_case": LabellingFunction(0.15, 0.5),
    "sentence_end": LabellingFunction(0.02, 0.005),
    "in_repeated_window": LabellingFunction(0.5, 0.9),
    "same_as_previous": LabellingFunction(0.1, 0.35),
    "same_as_second_previous": LabellingFunction(0.1, 0.35),
    "letter_characters": LabellingFunction(0.75, 0.5),
    "digit_characters": LabellingFunction(0.1, 0.4),
}

# Longer words are split into pieces of up to 2 characters for scripts written without spaces, or 12 for other scripts.
LONGEST_WORD_BYTES = 48
WORD_PIECE_PATTERN = (
    rf"[{UNSPACED_SCRIPT_RANGES}]{{1,2}}\pP{{0,2}}|[^{UNSPACED_SCRIPT_RANGES}]{{1,12}}"
)
# Maps full-width punctuation to its ASCII equivalent.
FULLWIDTH_PUNCTUATION_MAP = dict(zip("。，、！？：；", ".,,!?:;"))


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with a class ``prior`` and ``votes`` probabilities indexed by function, class and vote.

    Abstentions carry no evidence, so the posterior equals the prior when every labelling function abstains.
    """

    prior: np.ndarray
    votes: np.ndarray

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        tol: float = 1e-7,
        max_iter: int = 500,
    ) -> "LabelModel":
        """Fit the model with EM, given the distinct vote patterns and their document counts."""
        one_hot_votes = np.eye(3, 2)[patterns]
        expected_counts = np.zeros((len(patterns), 2))
        for _ in range(max_iter):
            vote_counts = (
                np.einsum("pc,plv->lcv", expected_counts, one_hot_votes) + PRIOR_VOTES
            )
            class_counts = expected_counts.sum(axis=0) + 1
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prev_counts = expected_counts
            expected_counts = model.posterior(patterns) * counts[:, None]
            if np.abs(expected_counts - prev_counts).sum() <= tol * counts.sum():
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each vote pattern."""
        return softmax(
            np.log(self.prior)
            + np.einsum("plv,lcv->pc", np.eye(3, 2)[patterns], np.log(self.votes))
        )

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint = self.votes * self.prior[:, None]
        return np.einsum("lcc->l", joint) / joint.sum(axis=(1, 2))


@dataclass(frozen=True)
class QualityModel:
    accuracies: Mapping[str, float]
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is prose, or 0 if it is null or has no words."""
        weights, bias = self.weights, self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            extractor = _TextFeatures(texts)
            rows, feature_ids, values = extractor.features(len(weights))
            logits = np.bincount(rows, weights[feature_ids] * values, len(texts)) + bias
            return pa.array(
                np.where(
                    extractor.words.per_row > 0, (1 + np.tanh(logits / 2)) / 2, 0.0
                )
            )

        return apply_text_udf(score_batch, "double", text)


def train_quality_model(
    docs: DataFrame, sample_size: int = 5_000, n_features: int = 4_096
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on at most ``sample_size`` distinct texts.

    Training holds a ``sample_size`` by ``n_features`` matrix in memory. With no training text, every score is 0.5.
    The model is independent of row order and partitioning, so a rerun keeps the same documents.
    """
    votes = apply_text_udf(
        lambda texts: _matrix_to_list_array(_TextFeatures(texts).votes()),
        "array<bigint>",
        "text",
    )
    pattern_counts = sorted(
        docs.select(votes.alias("votes")).groupBy("votes").count().collect()
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = LabelModel.fit(
        patterns, np.array([count for _, count in pattern_counts])
    )

    features, sample_votes = _build_training_set(
        sample_texts(docs, sample_size), n_features
    )
    weights = np.zeros((n_features, 2))
    bias = np.zeros(2)
    if len(features):
        weights, bias = fit_logistic(
            features, label_model.posterior(sample_votes), penalty=1e-5
        )
    accuracies = dict(zip(LABELLING_FUNCTIONS, label_model.accuracies().tolist()))
    return QualityModel(
        accuracies,
        weights[:, PROSE] - weights[:, JUNK],
        float(bias[PROSE] - bias[JUNK]),
    )


def with_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and ``kept`` (score >= ``min_score``). Texts that are null or have no words score 0."""
    scored = docs.withColumn("quality_score", model.score("text"))
    return scored.withColumn("kept", col("quality_score") >= min_score)


def filter_prose(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that ``with_quality`` would flag as ``kept``."""
    return docs.filter(model.score("text") >= min_score)


class _TextFeatures:
    """Extracts labelling function votes and classifier features from a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = _split_long_words(Words.of(texts))
        self._forms = forms = WordForms.of(words.vocabulary)
        has_few_non_letters = forms.chars - forms.letters <= np.maximum(
            2, forms.chars // 4
        )
        self._kinds = {
            "plain": (forms.letters > 0)
            & has_few_non_letters
            & (forms.symbols == 0)
            & ~forms.is_upper,
            "with_letters": forms.letters > 0,
            "with_symbols": forms.symbols > 0,
            "upper_case": forms.is_upper,
            "sentence_end": forms.ends_sentence,
        }
        self._repeats = {
            "in_repeated_window": is_repeated(words),
            "same_as_previous": self._equals_word_before(1),
            "same_as_second_previous": self._equals_word_before(2),
        }
        n_chars = np.maximum(words.total_by_entry(forms.chars), 1)
        by_class = {
            "letter": forms.letters,
            "digit": forms.digits,
            "symbol": forms.symbols,
        }
        self._characters = {
            f"{name}_characters": words.total_by_entry(n) / n_chars
            for name, n in by_class.items()
        }

    def votes(self) -> np.ndarray:
        words = self.words
        word_flags = {
            name: flags.take(words.entries) for name, flags in self._kinds.items()
        } | self._repeats
        ratios = {
            name: words.total(flags) / np.maximum(words.per_row, 1)
            for name, flags in word_flags.items()
        }
        ratios |= self._characters
        return np.column_stack(
            [
                rule.vote(ratios[name], words.per_row)
                for name, rule in LABELLING_FUNCTIONS.items()
            ]
        )

    def features(self, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in COO format (rows, feature ids, values). Duplicate entries are additive.

        Each value is the square root of a fraction: of words with a given spelling, shape, type or repetition type, or
        of their characters in a given class. Each junk vote adds an indicator feature, so the classifier generalises to
        unseen kinds of junk. Spellings are hashed into their own half of the feature space so that their collisions do
        not overwhelm the other features.
        """
        words = self.words
        n_buckets = np.uint64(n_features // 2)

        def hash_ids(namespace: int, size: int) -> np.ndarray:
            return (
                mix64(np.arange(size, dtype=np.uint64) + np.uint64(namespace << 32))
                % n_buckets
            )

        def compute_frequencies(
            feature_by_code: np.ndarray, codes: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            flat_idx = (
                words.rows.astype(np.min_scalar_type(len(words.per_row) * n_features))
                * n_features
            )
            flat_idx, counts = np.unique(
                flat_idx + feature_by_code.astype(flat_idx.dtype)[codes],
                return_counts=True,
            )
            return (
                flat_idx.astype(np.int64),
                counts / words.per_row[flat_idx // n_features],
            )

        type_bits, repeat_bits = (
            np.packbits(list(flags.values()), axis=0)[0]
            for flags in (self._kinds, self._repeats)
        )
        doc_features = np.vstack([*self._characters.values(), self.votes().T == JUNK])
        doc_flat_idx = (
            np.arange(len(words.per_row)) * n_features
            + hash_ids(2, len(doc_features)).view(np.int64)[:, None]
        )
        feature_groups = [
            compute_frequencies(
                hash_strings(pc.utf8_lower(words.vocabulary)) % n_buckets + n_buckets,
                words.entries,
            ),
            compute_frequencies(self._forms.shape % n_buckets, words.entries),
            compute_frequencies(hash_ids(0, 256)[type_bits], words.entries),
            compute_frequencies(hash_ids(1, 256), repeat_bits),
            (doc_flat_idx[doc_features > 0], doc_features[doc_features > 0]),
        ]
        flat_idx, values = map(np.concatenate, zip(*feature_groups))
        return *np.divmod(flat_idx, n_features), np.sqrt(values)

    def _equals_word_before(self, lag: int) -> np.ndarray:
        word_ids = self.words.entries
        rows = self.words.rows
        is_equal = np.zeros(len(word_ids), bool)
        is_equal[lag:] = (word_ids[lag:] == word_ids[:-lag]) & (
            rows[lag:] == rows[:-lag]
        )
        return is_equal


def _split_long_words(words: Words) -> Words:
    """Split every word longer than ``LONGEST_WORD_BYTES`` into shorter pieces."""
    is_long = pc.greater(pc.binary_length(words.vocabulary), LONGEST_WORD_BYTES)
    if not is_long.true_count:
        return words
    long_words = words.vocabulary.filter(is_long)
    for fullwidth_char, ascii_char in FULLWIDTH_PUNCTUATION_MAP.items():
        long_words = pc.replace_substring(long_words, fullwidth_char, ascii_char)
    pieces = Words.of(
        pc.replace_with_mask(
            words.vocabulary,
            is_long,
            pc.replace_substring_regex(long_words, WORD_PIECE_PATTERN, r"\0 "),
        )
    )
    parent_idx, ordinals = repeat_with_ordinals(pieces.per_row[words.entries])
    piece_ids = pieces.entries[
        (np.cumsum(pieces.per_row) - pieces.per_row)[words.entries[parent_idx]]
        + ordinals
    ]
    return Words(
        pieces.vocabulary,
        piece_ids,
        words.rows[parent_idx],
        words.total_by_entry(pieces.per_row),
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _build_training_set(
    sample: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    def extract_examples(texts: pa.Array) -> pa.Array:
        extractor = _TextFeatures(texts)
        rows, feature_ids, values = extractor.features(n_features)
        lengths = np.bincount(rows, minlength=len(texts))
        row_order = np.argsort(rows, kind="stable")
        return as_struct(
            votes=_matrix_to_list_array(extractor.votes()),
            features=as_lists(feature_ids[row_order].astype(np.int32), lengths),
            values=as_lists(values[row_order].astype(np.float32), lengths),
        )

    example = apply_text_udf(
        extract_examples,
        "struct<votes: array<bigint>, features: array<int>, values: array<float>>",
        "text",
    )
    examples = (
        sample.select("draw", example.alias("example"))
        .select("draw", "example.*")
        .toArrow()
    )
    table = examples.sort_by("draw").drop_columns("draw")
    votes, feature_ids, values = (
        pc.list_flatten(column).to_numpy() for column in table.columns
    )
    matrix = np.zeros((len(table), n_features), np.float32)
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["features"]).to_numpy()
    )
    np.add.at(matrix, (rows, feature_ids), values)
    return matrix, votes.reshape(-1, len(LABELLING_FUNCTIONS))
