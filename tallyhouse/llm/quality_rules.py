"""Quality rules: two fixed checks, then robust outlier detection within each language and source (a peer group).

Each document is represented as a vector of transformed statistics. Each group's centre and scatter matrix are minimum
covariance determinant (MCD) estimates, computed as in FastMCD (Rousseeuw and Van Driessen, 1999): several starting
points are tried on a bounded sample, and the best is refined with concentration steps (C-steps) over the full group
until the determinant converges. Each C-step is one aggregation of moments by distance bin, so a large source is
distributed across all tasks. The fitted models stay in a DataFrame.
"""

import math
from itertools import combinations_with_replacement
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    pmod,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm.statistics import STATISTICS, text_statistics
from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.session import store

BASE_FAILED_EXPR = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Feature expressions and the fallback scales used where a feature is degenerate in a group. Most prose has no symbols
# or repeats, which would make the scatter matrix singular and give a text with one ampersand an infinite distance.
FEATURE_SCALES = {
    "ln(n_words)": 1.5,
    "ln(word_chars / n_words)": 0.1,
    "sqrt(n_symbols / n_words)": 0.08,
    "sqrt(n_dup_lines / n_words)": 0.06,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_upper_words / n_words)": 0.1,
    "sqrt(1 - n_letter_words / n_words)": 0.12,
}
FEATURE_COLUMNS = [f"x{i}" for i in range(len(FEATURE_SCALES))]
FEATURE_PRODUCTS = [
    f"{left} * {right}"
    for left, right in combinations_with_replacement(FEATURE_COLUMNS, 2)
]
MODEL_SCHEMA = """peers string, centre array<double>, whitening array<double>, log_determinant double, settled boolean,
    factor double, ridge array<double>"""

# A feature is degenerate if more than this fraction of the group has the same value.
TIED_SHARE = 0.25
# Other features are shrunk towards their own robust scale, with a weight equivalent to this many rows.
SCALE_ROWS = 30

# A C-step bins squared distances at a relative width of about 1 / BINS_PER_NAT and partially weights the last bin used.
BINS_PER_NAT = 64
# C-steps stop when the relative decrease in the determinant is below this value.
TOLERANCE = 1e-3
RANDOM_STARTS = 8


class Correction(NamedTuple):
    """Consistency factor and ridge term that turn an MCD subset's covariance into a non-singular scatter matrix."""

    factor: float
    ridge: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, support: float) -> "Correction":
        """Estimate the correction. The factor compensates for truncating a normal in the non-degenerate features."""
        mode_counts = np.array(
            [np.unique(values, return_counts=True)[1].max() for values in points.T]
        )
        is_varying = mode_counts <= TIED_SHARE * len(points)
        scales = np.median(
            np.abs(points - np.median(points, axis=0)), axis=0
        ) / NormalDist().inv_cdf(0.75)
        ridge = np.where(
            is_varying,
            scales**2 * SCALE_ROWS / len(points),
            np.square(list(FEATURE_SCALES.values())),
        )
        dof = max(int(is_varying.sum()), 1)
        return cls(
            support / _chi_squared_cdf(_chi_squared_quantile(support, dof), dof + 2),
            ridge,
        )

    def scatter(self, covariance: np.ndarray | float) -> np.ndarray:
        return self.factor * covariance + np.diag(self.ridge)


def evaluate_quality_rules(
    docs: DataFrame,
    alpha: float = 1e-5,
    support: float = 0.6,
    min_peers: int = 30,
    sample_size: int = 1_500,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, text statistics, ``base_failed``, ``distance`` and ``kept`` per row.

    A text fails the base rules if it has fewer than 10 words (including null and empty texts) or more than 20% of its
    words are in repeated windows. Such rows are rejected, have a null distance and are excluded from fitting. Other
    rows get a Mahalanobis distance from the most concentrated ``support`` fraction of their peer group. They are kept
    up to and including the chi-squared cutoff with false positive rate ``alpha`` on normally distributed data, so tied
    documents get the same result.

    Null is treated as an ordinary language or source. Sources with fewer than ``min_peers`` documents are pooled by
    language, and pools that are still too small are merged into one. Initialisation uses about ``sample_size`` rows per
    group; the final estimates use all rows, including duplicates.
    """
    nested_stats = docs.select(
        "doc_id", "lang", "source", text_statistics("text").alias("statistics")
    )
    doc_stats = store(nested_stats.select("doc_id", "lang", "source", "statistics.*"))
    doc_stats = doc_stats.withColumn("base_failed", F.expr(BASE_FAILED_EXPR))
    peer_groups = broadcast_if_small(
        _assign_peer_groups(doc_stats.where("NOT base_failed"), min_peers)
    )
    vectors = join_lookup(
        doc_stats, peer_groups, ["lang", "source"], nulls_match=True
    ).withColumns(
        {
            name: F.expr(f"IF(base_failed, NULL, {expr})")
            for name, expr in zip(FEATURE_COLUMNS, FEATURE_SCALES)
        }
    )
    models = fit_models(vectors.where("NOT base_failed"), support, sample_size)
    max_distance = math.sqrt(_chi_squared_quantile(1 - alpha, len(FEATURE_COLUMNS)))
    return (
        join_lookup(vectors, models, ["peers"])
        .withColumn("distance", F.expr(f"sqrt({_squared_mahalanobis_sql()})"))
        .withColumn("kept", coalesce(col("distance") <= max_distance, lit(False)))
        .select(
            "doc_id", "lang", "source", *STATISTICS, "base_failed", "distance", "kept"
        )
    )


def fit_models(vectors: DataFrame, support: float, sample_size: int) -> DataFrame:
    """Fit one ``MODEL_SCHEMA`` row per group from ``doc_id``, ``peers``, ``n_peers`` and the ``FEATURE_COLUMNS``."""

    def fit_initial_model(sample: pd.DataFrame) -> pd.DataFrame:
        points = sample.sort_values("draw")[FEATURE_COLUMNS].to_numpy()
        return _build_model_row(
            sample["peers"][0],
            *find_initial_estimate(points, support),
            math.inf,
            Correction.of(points, support),
        )

    def run_c_step(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin", ignore_index=True)
        counts = bins["count"].to_numpy()
        n_support = _subset_size(counts.sum(), support)
        weights = (
            np.clip((n_support - counts.cumsum() + counts) / counts, 0, 1) / n_support
        )
        centre = weights @ bins[FEATURE_COLUMNS].to_numpy()
        moments = np.zeros((len(FEATURE_COLUMNS), len(FEATURE_COLUMNS)))
        moments[np.triu_indices(len(FEATURE_COLUMNS))] = (
            weights @ bins[FEATURE_PRODUCTS].to_numpy()
        )
        covariance = moments + np.triu(moments, 1).T - np.outer(centre, centre)
        correction = Correction(bins["factor"][0], bins["ridge"][0])
        prev_log_det = bins["log_determinant"][0]
        return _build_model_row(
            bins["peers"][0],
            centre,
            correction.scatter(covariance),
            prev_log_det,
            correction,
        )

    hashed = vectors.select(
        "peers",
        "n_peers",
        *FEATURE_COLUMNS,
        xxhash64("doc_id", *FEATURE_COLUMNS).alias("draw"),
    )
    sample = hashed.where(pmod("draw", "n_peers") < sample_size).distinct()
    models = sample.groupBy("peers").applyInPandas(fit_initial_model, MODEL_SCHEMA)
    # Reset the determinant: the sample's value is not comparable with the first C-step over all rows.
    models = broadcast_if_small(models.withColumn("log_determinant", lit(math.inf)))
    while not models.where("NOT settled").isEmpty():
        updated_models = (
            join_lookup(vectors, models.where("NOT settled"), ["peers"], how="inner")
            .groupBy(
                "peers",
                F.expr(
                    f"floor({BINS_PER_NAT} * log1p({_squared_mahalanobis_sql()})) AS bin"
                ),
            )
            .agg(
                count("*").alias("count"),
                *(
                    F.sum(F.expr(term)).alias(term)
                    for term in FEATURE_COLUMNS + FEATURE_PRODUCTS
                ),
            )
            .join(
                models.select("peers", "log_determinant", *Correction._fields), "peers"
            )
            .groupBy("peers")
            .applyInPandas(run_c_step, MODEL_SCHEMA)
        )
        models = broadcast_if_small(models.where("settled").unionByName(updated_models))
    return models


def find_initial_estimate(
    points: np.ndarray, support: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run C-steps from the median and random points, and return the centre and scatter with the lowest determinant."""
    n_support = _subset_size(len(points), support)
    correction = Correction.of(points, support)

    def run_c_steps(centre: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scatter = correction.scatter(0)
        prev_log_det = math.inf
        while True:
            distances = np.square((points - centre) @ _whitening_matrix(scatter).T).sum(
                axis=1
            )
            subset = points[np.argsort(distances, kind="stable")[:n_support]]
            centre = subset.mean(axis=0)
            scatter = correction.scatter(
                (subset - centre).T @ (subset - centre) / n_support
            )
            log_det = np.linalg.slogdet(scatter)[1]
            if log_det > prev_log_det - TOLERANCE:
                return log_det, centre, scatter
            prev_log_det = log_det

    initial_centres = [
        np.median(points, axis=0),
        *np.random.default_rng(0).choice(points, RANDOM_STARTS),
    ]
    return min(map(run_c_steps, initial_centres), key=lambda fit: fit[0])[1:]


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation of ``(X / dof) ** (1 / 3)`` for a chi-squared variable X."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _chi_squared_quantile(probability: float, dof: int) -> float:
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _chi_squared_cdf(value: float, dof: int) -> float:
    return _wilson_hilferty_distribution(dof).cdf((value / dof) ** (1 / 3))


def _assign_peer_groups(valid_docs: DataFrame, min_peers: int) -> DataFrame:
    """Map each language and source to its group key (``peers``) and group size (``n_peers``)."""
    source_counts = broadcast_if_small(valid_docs.groupBy("lang", "source").count())
    pool_counts = (
        source_counts.where(col("count") < min_peers)
        .groupBy("lang")
        .agg(F.sum("count").alias("pooled"))
    )
    fallback_size = (
        pool_counts.where(col("pooled") < min_peers).agg(F.sum("pooled")).scalar()
    )
    by_source = col("count") >= min_peers
    by_language = col("pooled") >= min_peers
    group_key = (
        when(by_source, array("lang", "source"))
        .when(by_language, array("lang"))
        .otherwise(array())
    )
    group_size = (
        when(by_source, col("count"))
        .when(by_language, col("pooled"))
        .otherwise(fallback_size)
    )
    return join_lookup(source_counts, pool_counts, ["lang"], nulls_match=True).select(
        "lang", "source", to_json(group_key).alias("peers"), group_size.alias("n_peers")
    )


def _squared_mahalanobis_sql() -> str:
    n_features = len(FEATURE_COLUMNS)
    whitened = (
        " + ".join(
            f"whitening[{i * n_features + j}] * ({FEATURE_COLUMNS[j]} - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)


def _subset_size(n_rows: int, support: float) -> int:
    return min(int(n_rows * support) + 1, n_rows)


def _whitening_matrix(scatter: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(scatter))


def _build_model_row(
    group_key: str,
    centre: np.ndarray,
    scatter: np.ndarray,
    prev_log_det: float,
    correction: Correction,
) -> pd.DataFrame:
    log_det = np.linalg.slogdet(scatter)[1]
    converged = log_det > prev_log_det - TOLERANCE
    return pd.DataFrame(
        [
            (
                group_key,
                centre,
                _whitening_matrix(scatter).ravel(),
                log_det,
                converged,
                *correction,
            )
        ]
    )
