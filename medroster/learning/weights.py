"""An interpretable match model for data stewards, with one weight per comparison level.

A pair is described by a few *comparisons*: string columns that each take one of a few *levels*,
such as "same" or "close", or null if there is nothing to compare. The number of distinct comparison
patterns is bounded regardless of the number of pairs, so training runs one distributed count of
the patterns and fits the model on those counts alone.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, create_map, exp, lit

from medroster.session import create_small_df
from medroster.sources.storage import write_table

MAX_PATTERNS = 100_000

_PRIOR = "prior"
_SCHEMA = "comparison string, level string, log_odds double, probability double"


@dataclass(frozen=True)
class MatchWeights:
    """The prior log odds of a match and the additive weight of each comparison level."""

    prior: float
    weights: Mapping[tuple[str, str], float]

    def probability(self) -> Column:
        """Compute the match probability from the comparison columns. The result is never null."""
        log_odds = lit(self.prior)
        for comparison in sorted({comparison for comparison, _ in self.weights}):
            level_weights = [
                (level, w) for (c, level), w in self.weights.items() if c == comparison
            ]
            lookup = create_map(
                *[lit(value) for entry in level_weights for value in entry]
            )
            log_odds += coalesce(lookup[col(comparison)], lit(0.0))
        return 1 / (1 + exp(-log_odds))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table. The prior is stored as both log odds and a probability."""
        rows = [(_PRIOR, None, self.prior, 1 / (1 + math.exp(-self.prior)))]
        rows += [(*key, weight, None) for key, weight in self.weights.items()]
        write_table(create_small_df(spark, rows, _SCHEMA).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MatchWeights":
        """Load a saved model."""
        rows = spark.read.schema(_SCHEMA).parquet(path).collect()
        weights = {(row.comparison, row.level): row.log_odds for row in rows}
        return cls(weights.pop((_PRIOR, None)), weights)


def fit_supervised(
    pairs: DataFrame,
    comparisons: Sequence[str],
    label_col: str,
    l2_penalty: float = 0.5,
) -> MatchWeights:
    """Fit an L2-regularized logistic regression of the boolean `label_col` on the levels."""
    patterns = _count_patterns(pairs, [*comparisons, label_col])
    features = sorted(
        {
            (name, row[i])
            for row in patterns
            for i, name in enumerate(comparisons)
            if row[i]
        }
    )
    # Add one featureless example per class to keep the fit finite if either class is absent.
    patterns += [
        (*[None] * len(comparisons), is_match, 1) for is_match in (False, True)
    ]
    columns_ddl = ", ".join(f"{name} string" for name in comparisons)
    examples = create_small_df(
        pairs.sparkSession, patterns, f"{columns_ddl}, label boolean, pairs bigint"
    )
    indicators = [
        col(name).eqNullSafe(level).cast("double") for name, level in features
    ]
    estimator = LogisticRegression(
        weightCol="pairs",
        regParam=l2_penalty / sum(row[-1] for row in patterns),
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = estimator.fit(
        examples.coalesce(1).select(
            array_to_vector(array(*indicators, lit(0.0))).alias("features"),
            col("label").cast("double"),
            "pairs",
        )
    )
    return MatchWeights(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def fit_unsupervised(
    pairs: DataFrame, levels: Mapping[str, Sequence[str]], iterations: int = 200
) -> MatchWeights:
    """Fit a Fellegi-Sunter model to unlabelled pairs by expectation-maximization (EM).

    Assumes two latent classes with conditionally independent comparisons. `levels` lists each
    comparison's levels from most to least similar. The order only determines which class holds the
    matches: EM is initialized to treat the more similar pairs as matches.
    """
    patterns = _count_patterns(pairs, list(levels))
    features = [(name, level) for name, options in levels.items() for level in options]
    column_index = {name: i for i, name in enumerate(levels)}
    counts = np.array([row[-1] for row in patterns], dtype=float)
    indicators = np.array(
        [
            [row[column_index[name]] == level for name, level in features]
            for row in patterns
        ],
        dtype=float,
    ).reshape(len(patterns), len(features))
    same_comparison = np.array(
        [[a == b for b, _ in features] for a, _ in features], dtype=float
    )

    def log_frequencies(class_counts: np.ndarray) -> np.ndarray:
        smoothed_counts = class_counts @ indicators + 1
        return np.log(smoothed_counts / (same_comparison @ smoothed_counts))

    prior = 0.0
    weights = np.concatenate(
        [np.linspace(1, -1, len(options)) for options in levels.values()]
    )
    for _ in range(iterations):
        matches = counts / (1 + np.exp(-(prior + indicators @ weights)))
        non_matches = counts - matches
        prior = math.log((matches.sum() + 1) / (non_matches.sum() + 1))
        weights = log_frequencies(matches) - log_frequencies(non_matches)
    return MatchWeights(prior, dict(zip(features, weights.tolist())))


def _count_patterns(pairs: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Collect each distinct pattern with its count, sorted so that fitting is reproducible."""
    patterns = pairs.groupBy(*columns).count().coalesce(1).take(MAX_PATTERNS + 1)
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"The comparisons {list(columns)} have too many levels")
    return sorted(map(tuple, patterns), key=repr)
