"""Licence detection with a trained paragraph classifier.

A logistic regression over sparse word unigrams and bigrams labels each paragraph with a licence family or ``unknown``.
All out-of-vocabulary words map to one token, so an unrecognised licence name is also a signal. The temperature and the
``unknown`` bias are calibrated on fully held-out templates. A prediction is confirmed only if the paragraph also
contains most of the terms of one of that family's notices, including the full licence name.

The model is fitted once on a bounded training set. The scan is a single Spark expression and needs no shuffle.
"""

import json
import random
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, split, xxhash64

from tallyhouse.functions.sql import sql_let, sql_text
from tallyhouse.llm.license_notices import (
    HARD_NEGATIVES,
    DENIAL_TEMPLATES,
    GRANT_TEMPLATES,
    LICENSE_NAMES,
    NOTICES,
)
from tallyhouse.llm.linear import fit_logistic_adam, softmax
from tallyhouse.llm.sampling import sample_texts

UNKNOWN = "unknown"
WORD_PATTERN = r"[\p{L}\p{N}]+"
# A line break, except within a wrapped sentence: after a letter or comma, and before a lower-case letter or a comment.
PARAGRAPH_BREAK = (
    r"\n(?:(?<![\p{L},]\r?\n)|(?![ \t]*(?:\p{Ll}|[#*/;-]{1,3}[ \t]+[\p{L}\p{N}(])))\s*"
)
# Placeholder for words that appear in no training example.
OOV_TOKEN = "?"
# Stop words: a term made up only of these carries no licence signal.
FUNCTION_WORDS = frozenset(
    [
        OOV_TOKEN,
        *"a an and any are as be by can for in into is it of on or that the this to was with".split(),
    ]
)
NEGATIONS = frozenset(["not", "no", "longer", "never", "incompatible"])

VARIANTS_PER_NOTICE = 30
VARIANTS_PER_NAME = 6
# Every Nth generic grant or denial template is held out for calibration.
HOLDOUT_INTERVAL = 4
# Minimum number of examples a term must appear in to become a feature.
MIN_TERM_COUNT = 15
L2_PENALTY = 1e-5
TEMPERATURES = np.geomspace(0.5, 4, 16)
UNKNOWN_SHIFTS = np.linspace(-3, 3, 25)


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier. ``families`` starts with ``unknown``; ``bias`` and per-term ``weights`` follow its order.

    Each template holds the ``terms`` of a notice and the terms of the licence ``name`` it mentions.
    """

    families: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    bias: Sequence[float]
    templates: Mapping[str, Sequence[Mapping[str, Sequence[str]]]]
    vocabulary: frozenset[str]


class _Example(NamedTuple):
    family: str
    text: str
    name: str
    variants: int
    is_held_out: bool = False

    def template(self) -> dict[str, list[str]]:
        return {"terms": terms(words(self.text)), "name": terms(words(self.name))}


def train_license_model(
    background: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    sample_size: int = 1_000,
    names: Mapping[str, Sequence[str]] = LICENSE_NAMES,
) -> LicenseModel:
    """Train the classifier, using augmented ``notices`` and grants of the licences in ``names`` as positives.

    Negatives are grants of unrecognised licences, denials, hard negatives, random sequences of their words, and up to
    ``sample_size`` paragraphs from as many ``background`` documents, excluding paragraphs that resemble a notice.
    The background sample may be empty.
    """
    families = [UNKNOWN, *notices]
    base_examples = list(_generate_base_examples(notices, names))
    vocabulary = frozenset(
        word for example in base_examples for word in words(example.text)
    )
    templates = {
        family: [
            example.template() for example in base_examples if example.family == family
        ]
        for family in notices
    }
    template_term_sets = [
        set(template["terms"])
        for family_templates in templates.values()
        for template in family_templates
    ]
    examples = list(_augment_examples(base_examples, random.Random(0)))
    term_counts = Counter(
        term for _, example_terms, _ in examples for term in example_terms
    )
    feature_index = {
        term: column
        for column, term in enumerate(
            sorted(term for term in term_counts if term_counts[term] >= MIN_TERM_COUNT)
        )
    }
    for example_terms in _sample_background_terms(background, vocabulary, sample_size):
        if all(
            2 * len(template.intersection(example_terms)) < len(template)
            for template in template_term_sets
        ):
            examples.append((UNKNOWN, example_terms, False))

    features = np.zeros((len(examples), len(feature_index)), np.float32)
    for row, (_, example_terms, _) in enumerate(examples):
        features[
            row,
            [feature_index[term] for term in example_terms if term in feature_index],
        ] = 1
    labels = np.array([families.index(family) for family, _, _ in examples])
    targets = np.eye(len(families))[labels]
    holdout_mask = np.array([is_held_out for _, _, is_held_out in examples])
    weights, bias = fit_logistic_adam(
        features[~holdout_mask], targets[~holdout_mask], L2_PENALTY
    )
    temperature, shift = _fit_calibration(
        features[holdout_mask] @ weights + bias, labels[holdout_mask]
    )

    fitted_params = fit_logistic_adam(features, targets, L2_PENALTY)
    weights, bias = (
        np.round(values.astype(float) / temperature, 3).tolist()
        for values in fitted_params
    )
    bias[0] += shift
    return LicenseModel(
        families, dict(zip(feature_index, weights)), bias, templates, vocabulary
    )


def with_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Add a ``notices`` column, plus the ``license`` and ``probability`` of the most probable confirmed notice.

    ``notices`` has one entry per paragraph classified into a family: its zero-based ``number``, ``text``, ``family``,
    ``probability``, ``similarity`` and ``confirmed``. ``similarity`` is the highest fraction of a template's terms
    found in the paragraph, over the family's templates whose licence name it contains. ``confirmed`` is true when that
    reaches ``min_similarity``. Probability ties go to the earliest paragraph. If no notice is confirmed, as for null
    or empty text, ``license`` is ``unknown`` and ``probability`` is null.
    """
    paragraphs = f"split(coalesce(text, ''), {sql_text(PARAGRAPH_BREAK)})"
    # Skip scoring paragraphs that share no word with any template, since they cannot be notices.
    notice_terms = {
        term
        for templates in model.templates.values()
        for template in templates
        for term in template["terms"]
    }
    in_notice_words = _in_list_sql(sorted(notice_terms & model.vocabulary))
    prediction = sql_let(
        "terms", _terms_sql("words", model.vocabulary), _notice_sql(min_similarity)
    )
    notice = sql_let(
        "words",
        _words_sql("paragraph"),
        f"IF(exists(words, word -> word {in_notice_words}), {prediction}, NULL)",
    )
    notices = f"filter(transform({paragraphs}, (paragraph, number) -> {notice}), found -> found IS NOT NULL)"
    for name, constant in _model_constants_sql(model).items():
        notices = sql_let(name, constant, notices)

    confirmed_notices = "filter(notices, found -> found.confirmed)"
    best_notice = f"array_min(transform({confirmed_notices}, found -> struct(-found.probability, found))).found"
    return docs.withColumn("notices", expr(notices)).withColumns(
        {
            "license": expr(f"coalesce({best_notice}.family, '{UNKNOWN}')"),
            "probability": expr(f"{best_notice}.probability"),
        }
    )


def words(text: str) -> list[str]:
    return regex.findall(WORD_PATTERN, text.lower())


def terms(tokens: Sequence[str]) -> list[str]:
    """Return the distinct unigrams and bigrams, excluding those made up only of stop words."""
    ngrams = [*zip(tokens), *pairwise(tokens)]
    return sorted(
        {" ".join(ngram) for ngram in ngrams if not FUNCTION_WORDS.issuperset(ngram)}
    )


def _generate_base_examples(
    notices: Mapping[str, Sequence[str]], names: Mapping[str, Sequence[str]]
) -> Iterator[_Example]:
    """Yield the examples to augment. An unfilled ``{}`` placeholder stands for an unrecognised licence name."""
    for family, texts in {**notices, UNKNOWN: HARD_NEGATIVES}.items():
        for text in texts:
            name = next((name for name in names.get(family, ()) if name in text), "")
            yield _Example(family, text, name, VARIANTS_PER_NOTICE)
            if name:
                yield _Example(
                    UNKNOWN, text.replace(name, "{}"), "", VARIANTS_PER_NOTICE
                )
    for index, template in enumerate([*GRANT_TEMPLATES, *DENIAL_TEMPLATES], start=2):
        is_held_out = index % HOLDOUT_INTERVAL == 0
        yield _Example(UNKNOWN, template, "", VARIANTS_PER_NOTICE, is_held_out)
        for family in notices:
            for name in names.get(family, ()):
                label = family if template in GRANT_TEMPLATES else UNKNOWN
                yield _Example(
                    label, template.format(name), name, VARIANTS_PER_NAME, is_held_out
                )


def _augment_examples(
    base_examples: Sequence[_Example], rng: random.Random
) -> Iterator[tuple[str, list[str], bool]]:
    """Yield ``(family, terms, is_held_out)`` for variants with random word dropout and surrounding filler words.

    Grants are also emitted in negated form, so the model learns that a negation outweighs all evidence for a family.
    """
    filler_words = [
        word for text in HARD_NEGATIVES for word in words(text) if word not in NEGATIONS
    ] + [OOV_TOKEN] * 100
    noise_words = [
        word
        for example in base_examples
        if not example.name
        for word in words(example.text)
    ]
    for family, text, name, num_variants, is_held_out in base_examples:
        head, placeholder, tail = text.partition("{}")
        for _ in range(num_variants):
            tokens = [
                *words(head),
                *[OOV_TOKEN] * (rng.randint(1, 2) if placeholder else 0),
                *words(tail),
            ]
            dropout_rate, protected_words = rng.choice(
                [0, 0.05, 0.15]
            ), NEGATIONS.union(words(name))
            retained_tokens = [
                word
                for word in tokens
                if word in protected_words
                or len(tokens) <= 3
                or rng.random() >= dropout_rate
            ]
            prefix, suffix = (
                rng.choices(filler_words, k=rng.choice([0, 0, 2, 6])) for _ in range(2)
            )
            yield family, terms([*prefix, *retained_tokens, *suffix]), is_held_out
            if family != UNKNOWN and "under" in tokens[1:]:
                verb_index = tokens.index("under") - 1
                negation = words(rng.choice(["not", "never", "no longer"]))
                yield UNKNOWN, terms(
                    [*prefix, *tokens[:verb_index], *negation, *tokens[verb_index:]]
                ), is_held_out
            if rng.random() < 0.15:
                yield UNKNOWN, terms(
                    rng.choices(noise_words, k=rng.choice([0, 1, 2, 4, 8, 16, 32]))
                ), is_held_out


def _sample_background_terms(
    background: DataFrame, vocabulary: frozenset[str], sample_size: int
) -> list[list[str]]:
    terms_expr = sql_let(
        "words", _words_sql("paragraph"), _terms_sql("words", vocabulary)
    )
    paragraphs = sample_texts(background, sample_size).select(
        explode(split("text", PARAGRAPH_BREAK)).alias("paragraph")
    )
    return [
        paragraph_terms
        for (paragraph_terms,) in paragraphs.orderBy(xxhash64("paragraph"))
        .limit(sample_size)
        .selectExpr(terms_expr)
        .collect()
    ]


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the temperature and ``unknown`` logit shift that maximise the likelihood of the labels."""
    is_unknown = np.arange(logits.shape[1]) == 0

    def log_likelihood(params: tuple[float, float]) -> float:
        probabilities = softmax(logits / params[0] + params[1] * is_unknown)
        return np.log(probabilities[np.arange(len(labels)), labels]).sum()

    return max(
        product(TEMPERATURES.tolist(), UNKNOWN_SHIFTS.tolist()), key=log_likelihood
    )


def _model_constants_sql(model: LicenseModel) -> dict[str, str]:
    """Return the model as SQL constants, keyed by the variable names that ``_notice_sql`` expects."""
    # Spark map lookups are linear scans, so bucket the weights into many small maps by term hash.
    buckets = [{} for _ in model.weights]
    for term, weights in model.weights.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = weights
    constants = {
        "buckets": (buckets, "array<map<string, array<double>>>"),
        "bias": (model.bias, "array<double>"),
        "families": (model.families, "array<string>"),
        "templates": (
            [model.templates.get(family, []) for family in model.families],
            "array<array<struct<terms: array<string>, name: array<string>>>>",
        ),
    }
    return {
        name: f"from_json({sql_text(json.dumps(value))}, '{schema}')"
        for name, (value, schema) in constants.items()
    }


def _notice_sql(min_similarity: float) -> str:
    """Build SQL for the notice struct of ``paragraph`` from its ``number`` and ``terms``, or null if not a notice."""
    logits = """aggregate(
        array_compact(transform(terms, term -> try_element_at(buckets[INT(crc32(term) % size(buckets))], term))),
        bias,
        (total, weights) -> zip_with(total, weights, (so_far, weight) -> so_far + weight))"""
    containment = "IF(size(array_except(own.name, terms)) = 0, size(array_intersect(own.terms, terms)) / size(own.terms), 0)"
    similarity = f"array_max(transform(templates[best], own -> {containment}))"
    notice = f"""named_struct(
        'number', number,
        'text', paragraph,
        'family', families[best],
        'probability', 1 / aggregate(logits, 0D, (odds, logit) -> odds + exp(logit - logits[best])),
        'similarity', similarity,
        'confirmed', similarity >= {min_similarity})"""
    notice_or_null = f"IF(best > 0, {sql_let('similarity', similarity, notice)}, NULL)"
    return sql_let(
        "logits",
        logits,
        sql_let(
            "best", "INT(array_position(logits, array_max(logits))) - 1", notice_or_null
        ),
    )


def _words_sql(text_expr: str) -> str:
    return f"regexp_extract_all(lower({text_expr}), {sql_text(WORD_PATTERN)}, 0)"


def _terms_sql(words_expr: str, vocabulary: frozenset[str]) -> str:
    unigrams = f"transform({words_expr}, word -> IF(word {_in_list_sql(sorted(vocabulary))}, word, '{OOV_TOKEN}'))"
    bigrams = "transform(slice(known, 2, size(known)), (word, before) -> concat(known[before], ' ', word))"
    return sql_let("known", unigrams, f"array_distinct(concat(known, {bigrams}))")


def _in_list_sql(values: Sequence[str]) -> str:
    return f"IN ({', '.join(map(sql_text, values))})"
