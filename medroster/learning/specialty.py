"""Infer a provider's specialty from their practice locations and co-located providers.

A provider's *contexts* are the addresses (`door`) and site names in their records. Each context is
evidence for the specialties of the labelled providers who share it, and a word in a site name is
evidence for any specialty that starts with that word. A logistic regression learns the weights for
each kind of evidence. Specialties entered in encounters are never used.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    explode,
    floor,
    get,
    isnotnull,
    least,
    lit,
    log2,
    when,
)

from medroster.functions.address import ADDRESS_FIELDS
from medroster.functions.aggregates import first_by
from medroster.functions.dates import utc_midnight
from medroster.functions.npi import is_valid_npi
from medroster.functions.text import empty_to_null, words
from medroster.learning.comparisons import place_profile
from medroster.learning.weights import MatchWeights, fit_supervised
from medroster.mastering.keys import NPI
from medroster.operators.columns import compute_once
from medroster.operators.joins import skew_join
from medroster.session import run_concurrently
from medroster.sources.inputs import Inputs
from medroster.sources.storage import (
    job_folder,
    materialize,
    materialize_all,
    overwrite,
    write_table,
)

DOOR = "door"
SITE_NAME = "site_name"
NAME_WORD = "name_word"
CONTEXT_KINDS = (DOOR, SITE_NAME, NAME_WORD)
COMPARISONS = (*CONTEXT_KINDS, "commonness")

# Added to each context's vote total to down-weight contexts with few labelled providers.
SMOOTHING_PSEUDOCOUNT = 0.5


def label_providers(records: DataFrame, cutoff: str) -> DataFrame:
    """Return each valid NPI with its registry specialty and data split.

    Labelled providers registered before `cutoff` form the training set.
    """
    from_registry = col("from_registry")
    provider_records = records.filter(is_valid_npi()).select(
        col("npi").alias(NPI),
        when(from_registry, col("specialty")).alias("specialty"),
        (from_registry & (col("ingest_ts") < lit(utc_midnight(cutoff)))).alias(
            "is_early"
        ),
    )
    label = F.min("specialty")
    split = (
        when(label.isNull(), "unlabelled")
        .when(F.max("is_early"), "train")
        .otherwise("test")
    )
    return (
        provider_records.distinct()
        .groupBy(NPI)
        .agg(label.alias("known_specialty"), split.alias("data_split"))
    )


def provider_contexts(records: DataFrame) -> DataFrame:
    """Return the `share` of each provider's records that contain each context."""
    site_counts = materialize(
        records.filter(is_valid_npi())
        .groupBy(col("npi").alias(NPI), "site_name", *ADDRESS_FIELDS)
        .count()
    )
    parsed = compute_once(
        site_counts, {"place": place_profile(), "words": words("site_name")}
    )
    address_key = concat_ws("|", "place.house", "place.city", "place.unit")
    keys = {
        DOOR: array(when(isnotnull("place.house"), address_key)),
        SITE_NAME: array(empty_to_null(array_join("words", " "))),
        NAME_WORD: array_distinct("words"),
    }
    context_counts = materialize(
        parsed.unpivot(
            [NPI, "count"], [k.alias(kind) for kind, k in keys.items()], "kind", "keys"
        )
        .select(NPI, "count", "kind", explode("keys").alias("context"))
        .dropna()
        .groupBy(NPI, "kind", "context")
        .agg(F.sum("count").alias("count"))
    )
    provider_totals = site_counts.groupBy(NPI).agg(F.sum("count").alias("records"))
    share = (col("count") / col("records")).alias("share")
    return skew_join(context_counts, provider_totals, NPI).select(
        NPI, "kind", "context", share
    )


class SpecialtyModel:
    """Specialty classifier persisted as per-context votes, specialty frequencies and weights."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def fit(self, contexts: DataFrame, train_labels: DataFrame) -> None:
        """Fit and save the model. `train_labels` holds each training provider's `label`."""
        votes = (
            skew_join(contexts.filter(col("kind") != NAME_WORD), train_labels, NPI)
            .groupBy("kind", "context", col("label").alias("specialty"))
            .agg(F.sum("share").alias("votes"))
        )
        frequencies = train_labels.groupBy(col("label").alias("specialty")).count()
        tables = {"votes": votes, "specialties": frequencies}
        run_concurrently(
            self.spark,
            [partial(write_table, df, f"{self.path}/{n}") for n, df in tables.items()],
        )
        examples = self._candidates(contexts, train_labels).withColumn(
            "is_right", col("specialty") == col("label")
        )
        fit_supervised(examples, COMPARISONS, "is_right").save(
            self.spark, f"{self.path}/weights"
        )

    def predict(self, contexts: DataFrame, providers: DataFrame) -> DataFrame:
        """Predict each provider's specialty. `label` must be null outside the training set."""
        confidence = MatchWeights.load(self.spark, f"{self.path}/weights").probability()
        scored = self._candidates(contexts, providers).withColumn(
            "confidence", confidence
        )
        best = first_by(-col("confidence"), -col("evidence"), "specialty", "confidence")
        return scored.groupBy(NPI).agg(
            best["specialty"].alias("predicted_specialty"),
            best["confidence"].alias("confidence"),
        )

    def _candidates(self, contexts: DataFrame, providers: DataFrame) -> DataFrame:
        """Return each provider's candidate specialties with their comparison levels.

        Candidates are all specialties with evidence, plus the majority class as a fallback.
        """
        specialties = self.spark.read.parquet(f"{self.path}/specialties")
        votes = self.spark.read.parquet(f"{self.path}/votes")
        share = col("count") / specialties.agg(F.sum("count")).scalar()
        specialties = specialties.withColumn("commonness", _bucketize_share(share))
        keyword_contexts = specialties.withColumns(
            {"kind": lit(NAME_WORD), "context": get(words("specialty"), 0)}
        )
        vote_totals = votes.groupBy("kind", "context").agg(
            F.sum("votes").alias("turnout")
        )
        context_lookup = (
            skew_join(votes, specialties, "specialty")
            .join(vote_totals, ["kind", "context"])
            .unionByName(keyword_contexts, allowMissingColumns=True)
        )
        # Leave-one-out: exclude a training provider's own vote to avoid target leakage.
        own_share = when(isnotnull("label"), col("share")).otherwise(0)
        own_vote = when(col("label") == col("specialty"), own_share).otherwise(0)
        support = (col("votes") - own_vote) / (
            col("turnout") - own_share + SMOOTHING_PSEUDOCOUNT
        )
        evidence = F.round(col("share") * coalesce(support, lit(1.0)), 6)
        context_evidence = skew_join(
            skew_join(contexts, providers, NPI),
            context_lookup,
            ["kind", "context"],
            keys_like=contexts,
        ).withColumn("evidence", evidence)

        majority_class = specialties.agg(
            first_by(-col("count"), "specialty", "commonness")
        ).scalar()
        fallback = providers.withColumn("commonest", majority_class).select(
            NPI, "label", "commonest.specialty", "commonest.commonness"
        )
        evidence_by_kind = {
            kind: F.sum(when(col("kind") == kind, col("evidence")))
            for kind in CONTEXT_KINDS
        }
        return (
            context_evidence.filter(col("evidence") > 0)
            .unionByName(fallback, allowMissingColumns=True)
            .dropna(subset="specialty")
            .groupBy(NPI, "label", "specialty", "commonness")
            .agg(
                *[
                    _bucketize_share(total).alias(kind)
                    for kind, total in evidence_by_kind.items()
                ],
                F.round(coalesce(F.sum("evidence"), lit(0.0)), 6).alias("evidence"),
            )
        )


def specialty_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-02-01",
) -> DataFrame:
    """Predict every provider's specialty and evaluate on those registered on or after `cutoff`."""
    job_dir = job_folder(spark, out_dir)
    records = Inputs(spark, data_dir).records()
    providers, contexts = materialize_all(
        label_providers(records, cutoff), provider_contexts(records)
    )
    is_train = col("data_split") == "train"
    labels = providers.select(
        NPI, when(is_train, col("known_specialty")).alias("label")
    )

    model = SpecialtyModel(spark, f"{job_dir}/model")
    model.fit(contexts, labels.dropna())
    predictions = overwrite(
        providers.join(model.predict(contexts, labels), NPI, "left"),
        f"{job_dir}/predictions",
    )
    is_correct = equal_null("predicted_specialty", "known_specialty").cast("int")
    metrics = predictions.filter(col("data_split") == "test").agg(
        count("*").alias("test_providers"), avg(is_correct).alias("accuracy")
    )
    write_table(metrics, f"{job_dir}/quality")
    return predictions


def _bucketize_share(share: Column) -> Column:
    """Bucket a share on a log scale as `floor(-log2(share))`, capped at 5."""
    return least(floor(-log2(F.round(share, 6))), when(share.isNotNull(), 5)).cast(
        "string"
    )
