"""Impute missing NPIs from provider name and site, trained on encounters that have an NPI.

Each name and site is expanded into features, from full name plus address down to address alone.
The model stores the most frequent NPI for each feature value, and the accuracy of features with the
same type, support and purity. The feature with the highest confidence determines the prediction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from medroster.functions.address import ADDRESS_FIELDS, site_id_of
from medroster.functions.aggregates import first_by, total
from medroster.functions.dates import utc_midnight
from medroster.functions.npi import is_valid_npi
from medroster.learning.comparisons import place_profile, with_person_profile
from medroster.mastering.keys import SITE
from medroster.operators.columns import compute_once
from medroster.operators.joins import null_safe_join, skew_join
from medroster.plans.canonical import DEFAULT_CUTOFF
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, materialize, overwrite, write_table

NAME = "treating_provider_name"
EVIDENCE_BUCKET_COLUMNS = ("kind", "support", "purity")

# Below this confidence the model abstains.
MIN_CONFIDENCE = 0.1


def count_observations(encounters: DataFrame, cutoff: str) -> DataFrame:
    """Count rows per name, site, valid NPI and side of `cutoff`, and add name and site profiles."""
    counts = encounters.groupBy(
        col("provider_name").alias(NAME),
        *ADDRESS_FIELDS,
        when(is_valid_npi(), col("npi")).alias("npi"),
        (col("ingest_ts") < lit(utc_midnight(cutoff))).alias("is_early"),
    ).count()
    keyed = compute_once(counts, {SITE: site_id_of()})
    with_place = compute_once(keyed, {"place": place_profile()})
    return with_person_profile(with_place.drop(*ADDRESS_FIELDS), NAME)


def explode_features(observations: DataFrame) -> DataFrame:
    """Return one row per feature with no null parts, with its type in `kind` and hash in `clue`."""
    given = col("person.given")
    surname = col("person.surname")
    initial = substring(given, 1, 1)
    city = col("place.city")
    address_key = concat(
        col("place.house"), lit("|"), city, coalesce("place.unit", lit(""))
    )
    features = {
        "name at door": [given, surname, address_key],
        "name in city": [given, surname, city],
        "name": [given, surname],
        "initial and surname in city": [initial, surname, city],
        "initial and surname": [initial, surname],
        "surname at door": [surname, address_key],
        "surname in city": [surname, city],
        "given name at door": [given, address_key],
        "given name in city": [given, city],
        "door": [address_key],
    }
    feature_hashes = [
        when(concat(*parts).isNotNull(), xxhash64(lit(kind), *parts)).alias(kind)
        for kind, parts in features.items()
    ]
    id_columns = [
        name for name in observations.columns if name not in ("person", "place")
    ]
    return observations.unpivot(id_columns, feature_hashes, "kind", "clue").dropna(
        subset="clue"
    )


class NpiModel:
    """Persisted model of the top NPI per feature value and the confidence per evidence bucket."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def fit(self, train: DataFrame) -> None:
        """Fit and save the model from observations with `npi` and `count` columns."""
        votes = (
            explode_features(train)
            .groupBy("kind", "clue", "npi")
            .agg(F.sum("count").alias("votes"))
        )
        top_npi = first_by(-col("votes"), "npi")["npi"]
        feature_stats = votes.groupBy("kind", "clue").agg(
            top_npi.alias("npi"),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("turnout"),
            (top_npi != F.max(struct("votes", "npi"))["npi"]).alias("is_tied"),
        )
        feature_stats = overwrite(feature_stats, f"{self.path}/clues")
        write_table(_evaluate_leave_one_out(feature_stats), f"{self.path}/reliability")

    def predict(self, observations: DataFrame) -> DataFrame:
        """Return `predicted_npi` and `confidence` per stored name and site with a usable feature."""
        # Safe to broadcast: at most 400 rows (10 feature types x 8 support x 5 purity buckets).
        reliability = broadcast(self.spark.read.parquet(f"{self.path}/reliability"))
        scored_features = (
            self.spark.read.parquet(f"{self.path}/clues")
            .withColumns(_evidence_bucket(col("votes"), col("turnout")))
            .join(reliability, list(EVIDENCE_BUCKET_COLUMNS), "left")
            .select(
                "clue",
                "npi",
                "votes",
                coalesce("confidence", _fallback_confidence()).alias("confidence"),
            )
        )
        input_features = explode_features(
            observations.select(NAME, SITE, "person", "place")
        )
        best = first_by(-col("confidence"), -col("votes"), "npi", "confidence")
        return (
            skew_join(
                input_features,
                scored_features.filter(col("confidence") >= MIN_CONFIDENCE),
                "clue",
            )
            .groupBy(NAME, SITE)
            .agg(
                best["npi"].alias("predicted_npi"),
                best["confidence"].alias("confidence"),
            )
        )


def missing_npi_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the NPI for every name and site, testing on rows ingested on or after `cutoff`."""
    folder = job_folder(spark, out_dir)
    observations = materialize(
        count_observations(Inputs(spark, data_dir).encounters(), cutoff)
    )
    is_train = isnotnull("npi") & col("is_early")
    is_test = isnotnull("npi") & ~col("is_early")
    model = NpiModel(spark, f"{folder}/model")
    model.fit(observations.filter(is_train))

    model_input = materialize(
        observations.groupBy(NAME, SITE).agg(
            total("count", is_train).alias("train_count"),
            total("count", is_test).alias("test_count"),
            total("count", isnull("npi")).alias("missing_count"),
            F.min("person").alias("person"),
            F.min("place").alias("place"),
        )
    )
    scored = null_safe_join(
        model_input, model.predict(model_input), [NAME, SITE], "left"
    )
    predictions = overwrite(scored.drop("person", "place"), f"{folder}/predictions")

    test_counts = (
        observations.filter(is_test)
        .groupBy(NAME, SITE, "npi")
        .agg(F.sum("count").alias("count"))
    )
    predicted_npis = predictions.select(
        NAME, SITE, col("predicted_npi").alias("npi"), "confidence"
    )
    metrics = null_safe_join(
        test_counts, predicted_npis, [NAME, SITE, "npi"], "left"
    ).agg(
        total("count").alias("test_rows"),
        try_divide(total("count", isnotnull("confidence")), total("count")).alias(
            "accuracy"
        ),
    )
    write_table(metrics, f"{folder}/quality")
    return predictions


def _evidence_bucket(top_votes: Column, total_votes: Column) -> dict[str, Column]:
    """Bucket the top NPI's vote count on a log2 scale and its vote share in quarters."""
    return {
        "support": least(floor(log2(top_votes)), lit(7)),
        "purity": floor(top_votes * 4 / total_votes + 0.2),
    }


def _fallback_confidence() -> Column:
    """Return the smoothed vote share, used for evidence buckets not seen in training."""
    return col("votes") / (col("turnout") + 2)


def _evaluate_leave_one_out(feature_stats: DataFrame) -> DataFrame:
    """Compute smoothed leave-one-out accuracy for each evidence bucket.

    A held-out row is predicted correctly only if it has the top NPI and that NPI is not tied.
    """
    top_votes = col("votes")
    total_votes = col("turnout")
    is_tied = col("is_tied")

    def build_trial(
        row_count: Column, remaining_top_votes: Column, is_correct: Column
    ) -> Column:
        return struct(
            row_count.alias("rows"),
            remaining_top_votes.alias("lead"),
            is_correct.alias("is_right"),
        )

    trials = array(
        build_trial(
            top_votes, when(is_tied, top_votes).otherwise(top_votes - 1), ~is_tied
        ),
        build_trial(total_votes - top_votes, top_votes, lit(False)),
    )
    return (
        feature_stats.filter(total_votes > 1)
        .select("kind", "turnout", inline(trials))
        .filter(col("rows") > 0)
        .withColumns(_evidence_bucket(col("lead"), total_votes - 1))
        .groupBy(*EVIDENCE_BUCKET_COLUMNS)
        .agg(
            ((total("rows", col("is_right")) + 1) / (total("rows") + 2)).alias(
                "confidence"
            )
        )
    )
