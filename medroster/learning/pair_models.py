"""Pairwise match models for providers and sites, trained on reviewed record pairs.

Each job saves its model under `model` and, if labels are available, its test metrics under
`quality`. Scoring reloads the saved model, as any later run would.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, try_divide, when

from medroster.functions.address import address_columns, standard_address
from medroster.functions.aggregates import total
from medroster.functions.dates import utc_midnight
from medroster.learning.comparisons import (
    PROVIDER_LEVELS,
    SITE_COMPARISONS,
    compare_providers,
    compare_sites,
    place_profile,
    specialty_profile,
    with_person_profile,
    with_site_profile,
)
from medroster.learning.weights import MatchWeights, fit_supervised, fit_unsupervised
from medroster.operators.columns import compute_once, repartition_if_small
from medroster.plans.canonical import DEFAULT_CUTOFF
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, materialize, write_table

REVIEW_COLUMNS = ("review_id", "queued_ts", "is_match")
MATCH_THRESHOLD = 0.5


def provider_patterns(reviews: DataFrame) -> DataFrame:
    """Compute comparison levels for the record pair in each provider review."""
    reviews = repartition_if_small(reviews, "review_id")
    for side in ("observed", "candidate"):
        profiles = {
            f"{side}_place": place_profile(),
            f"{side}_specialty": specialty_profile(f"{side}_specialty"),
        }
        profiled = compute_once(
            reviews.withColumns(address_columns(f"{side}_address")), profiles
        )
        reviews = with_person_profile(profiled, f"{side}_name", f"{side}_person")
    return _select_patterns(reviews, compare_providers("observed", "candidate"))


def site_patterns(reviews: DataFrame, abbreviations: Mapping[str, str]) -> DataFrame:
    """Compute comparison levels for the record pair in each site review."""
    reviews = repartition_if_small(reviews, "review_id")
    for side in ("left", "right"):
        raw = reviews.withColumns(address_columns(f"{side}_address"))
        standardized = compute_once(raw, standard_address(abbreviations))
        reviews = with_site_profile(standardized, f"{side}_name", side)
    return _select_patterns(reviews, compare_sites("left", "right"))


def data_split(cutoff: str) -> Column:
    """Assign labeled reviews to train if queued before the UTC date `cutoff`, otherwise to test."""
    return (
        when(isnull("is_match"), "undecided")
        .when(col("queued_ts") < lit(utc_midnight(cutoff)), "train")
        .otherwise("test")
    )


def compute_classification_metrics(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, accuracy, precision and recall for `match_score`.

    Pairs with the same pattern share a score, so the window has at most one row per pattern.
    """
    score_counts = scored.groupBy("match_score").agg(
        count_if("is_match").alias("matches"),
        count_if(~col("is_match")).alias("others"),
    )
    positives = col("matches")
    negatives = col("others")
    score_window = Window.orderBy("match_score")
    negatives_below = F.sum(negatives).over(score_window) - negatives / 2
    is_predicted_match = col("match_score") >= MATCH_THRESHOLD
    true_positives = total(positives, is_predicted_match)
    pair_count = total(positives + negatives)
    return score_counts.withColumn("outranked", negatives_below).agg(
        pair_count.alias("test_rows"),
        try_divide(
            F.sum(positives * col("outranked")),
            total(positives).cast("double") * total(negatives),
        ).alias("roc_auc"),
        try_divide(
            true_positives + total(negatives, ~is_predicted_match), pair_count
        ).alias("accuracy"),
        try_divide(
            true_positives, total(positives + negatives, is_predicted_match)
        ).alias("precision"),
        try_divide(true_positives, total(positives)).alias("recall"),
    )


def train_and_score(
    patterns: DataFrame, comparisons: Sequence[str], folder: str, cutoff: str
) -> DataFrame:
    """Fit on the training split, save the model and its test metrics, and score all reviews."""
    spark = patterns.sparkSession
    patterns = materialize(patterns.withColumn("data_split", data_split(cutoff)))
    train = patterns.filter(col("data_split") == "train")
    fit_supervised(train, comparisons, "is_match").save(spark, f"{folder}/model")

    model = MatchWeights.load(spark, f"{folder}/model")
    scored = patterns.withColumn("match_score", model.probability())
    write_table(
        compute_classification_metrics(scored.filter(col("data_split") == "test")),
        f"{folder}/quality",
    )
    is_match = col("match_score") >= MATCH_THRESHOLD
    return scored.select(
        "review_id", "data_split", "match_score", is_match.alias("predicted_match")
    )


def provider_match_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model to match observed providers to registry candidates, and score all pairs."""
    patterns = provider_patterns(
        Inputs(spark, data_dir).table("provider_match_reviews")
    )
    return train_and_score(
        patterns, list(PROVIDER_LEVELS), job_folder(spark, out_dir), cutoff
    )


def site_match_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a model to match site records that refer to the same place, and score all pairs."""
    inputs = Inputs(spark, data_dir)
    patterns = site_patterns(inputs.table("site_match_reviews"), inputs.abbreviations())
    return train_and_score(
        patterns, SITE_COMPARISONS, job_folder(spark, out_dir), cutoff
    )


def unsupervised_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate match probabilities for provider pairs without labels, e.g. for a new source."""
    path = f"{job_folder(spark, out_dir)}/model"
    patterns = provider_patterns(
        Inputs(spark, data_dir).table("provider_match_reviews")
    )
    patterns = materialize(patterns.select("review_id", *PROVIDER_LEVELS))
    fit_unsupervised(patterns, PROVIDER_LEVELS).save(spark, path)
    probability = MatchWeights.load(spark, path).probability()
    return patterns.select(
        "review_id", probability.alias("match_probability")
    ).withColumn("predicted_match", col("match_probability") >= MATCH_THRESHOLD)


def _select_patterns(pairs: DataFrame, comparisons: Mapping[str, Column]) -> DataFrame:
    return pairs.select(
        *REVIEW_COLUMNS, *[level.alias(c) for c, level in comparisons.items()]
    )
