"""Tests for the learned models: holdout metrics, label leakage and behaviour on known cases."""

import random
import re
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, pmod, struct

from medroster.functions.npi import is_valid_npi
from medroster.learning.entities import (
    EntityResolver,
    candidate_pairs,
    probabilistic_mastering,
)
from medroster.learning.missing_npi import missing_npi_model
from medroster.learning.pair_models import (
    provider_match_model,
    site_match_model,
    unsupervised_linkage,
)
from medroster.learning.specialty import specialty_model
from medroster.learning.weights import MatchWeights, fit_supervised, fit_unsupervised
from medroster.mastering.keys import with_keys
from medroster.session import create_small_df
from medroster.sources.inputs import Inputs
from tests.samples import (
    ABBREVIATIONS,
    NPIS,
    address,
    at,
    make_registry_row,
    make_encounter_row,
    write_tables,
)

CUTOFF = at("2025-10-01")


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def copy_with_modified_table(data_dir, output_dir: Path, table, get_overrides):
    """Copy the input tables, updating each row of `table` with `get_overrides(row)`."""
    write_tables(
        output_dir,
        **{
            table: [{**row, **get_overrides(row)} for row in read_rows(data_dir, table)]
        },
    )
    for file in output_dir.glob("*.parquet"):
        if file.stem != table:
            shutil.copyfile(Path(data_dir, file.name), file)
    return str(output_dir)


def roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    margins = scores[labels][:, None] - scores[~labels][None, :]
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.parametrize(
    ("job", "table", "min_auc", "min_accuracy"),
    [
        (provider_match_model, "provider_match_reviews", 0.9, 0.85),
        (site_match_model, "site_match_reviews", 0.93, 0.9),
    ],
)
def test_match_models(
    spark, generated_dir, tmp_path, job, table, min_auc, min_accuracy
):
    predictions = {
        row.review_id: row for row in job(spark, generated_dir, str(tmp_path)).collect()
    }
    reviews = read_rows(generated_dir, table)
    test_rows = [
        r for r in reviews if r["is_match"] is not None and r["queued_ts"] >= CUTOFF
    ]
    assert len(predictions) == len(reviews)
    test_ids = {
        review_id for review_id, row in predictions.items() if row.data_split == "test"
    }
    assert test_ids == {r["review_id"] for r in test_rows}

    auc = roc_auc(
        [predictions[r["review_id"]].match_score for r in test_rows],
        [r["is_match"] for r in test_rows],
    )
    accuracy = np.mean(
        [
            predictions[r["review_id"]].predicted_match == r["is_match"]
            for r in test_rows
        ]
    )
    assert auc >= min_auc and accuracy >= min_accuracy
    reported_metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert reported_metrics[:3] == pytest.approx((len(test_rows), auc, accuracy))

    def flip_test_labels_and_swap_sides(row):
        is_test = row["is_match"] is not None and row["queued_ts"] >= CUTOFF
        opposite_side = {"left": "right", "right": "left"}
        swapped = {
            f"{opposite_side[side]}_{field}": value
            for (side, _, field), value in (
                (k.partition("_"), v) for k, v in row.items()
            )
            if side in opposite_side
        }
        return {
            **swapped,
            "is_match": not row["is_match"] if is_test else row["is_match"],
        }

    modified_dir = copy_with_modified_table(
        generated_dir, tmp_path / "data", table, flip_test_labels_and_swap_sides
    )
    assert {
        row.review_id: row for row in job(spark, modified_dir).collect()
    } == predictions


def test_unsupervised_linkage_ranks_matches_without_labels(
    spark, generated_dir, tmp_path
):
    table = "provider_match_reviews"
    unlabeled_dir = copy_with_modified_table(
        generated_dir, tmp_path / "data", table, lambda row: {"is_match": None}
    )
    score_by_id = {
        row[0]: row[1] for row in unsupervised_linkage(spark, unlabeled_dir).collect()
    }
    assert {
        row[0]: row[1] for row in unsupervised_linkage(spark, generated_dir).collect()
    } == score_by_id
    labeled_rows = [
        row for row in read_rows(generated_dir, table) if row["is_match"] is not None
    ]
    scores = [score_by_id[r["review_id"]] for r in labeled_rows]
    assert roc_auc(scores, [r["is_match"] for r in labeled_rows]) > 0.87


def test_unsupervised_fit_recovers_prior_and_weights(spark, tmp_path):
    rng = random.Random(8)
    pairs = [
        tuple("same" if rng.random() < agreement_prob else "different" for _ in "abc")
        for agreement_prob in [0.9] * 6_000 + [0.1] * 14_000
    ]
    pairs_df = create_small_df(spark, pairs, "a string, b string, c string")
    model = fit_unsupervised(pairs_df, dict.fromkeys("abc", ("same", "different")))
    assert model.prior == pytest.approx(np.log(0.3 / 0.7), abs=0.1)
    assert model.weights["b", "same"] == pytest.approx(np.log(0.9 / 0.1), abs=0.1)
    model.save(spark, str(tmp_path))
    assert MatchWeights.load(spark, str(tmp_path)) == model


def test_single_class_and_unseen_levels_yield_valid_probabilities(spark):
    train_df = create_small_df(spark, [("same", True)] * 9, "a string, y boolean")
    model = fit_supervised(train_df, ["a"], "y")
    pairs_df = create_small_df(spark, [("same",), ("never seen",), (None,)], "a string")
    same_prob, unseen_prob, null_prob = [
        row[0] for row in pairs_df.select(model.probability()).collect()
    ]
    assert 0 < null_prob == unseen_prob < same_prob < 1


def test_specialty_model(spark, generated_dir, tmp_path):
    predictions = specialty_model(spark, generated_dir, str(tmp_path)).collect()
    train_labels = {
        row.known_specialty for row in predictions if row.data_split == "train"
    }
    assert all(
        row.predicted_specialty in train_labels and 0 < row.confidence < 1
        for row in predictions
    )
    test_rows = [row for row in predictions if row.data_split == "test"]
    accuracy = np.mean(
        [row.predicted_specialty == row.known_specialty for row in test_rows]
    )
    assert accuracy >= 0.4
    reported_metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert reported_metrics == pytest.approx((len(test_rows), accuracy))

    test_npis = {row.provider_npi for row in test_rows}
    modified_dir = copy_with_modified_table(
        generated_dir,
        tmp_path / "data",
        "registry",
        lambda row: (
            {"primary_specialty": "Astrology"} if row["npi"] in test_npis else {}
        ),
    )
    rerun_predictions = (
        specialty_model(spark, modified_dir).drop("known_specialty").collect()
    )
    assert set(rerun_predictions) == {(row[0], *row[2:]) for row in predictions}


def test_missing_npi_model(spark, generated_dir, tmp_path):
    predictions = missing_npi_model(spark, generated_dir, str(tmp_path)).collect()
    assert len({row[:2] for row in predictions}) == len(predictions)
    assert sum(sum(row[2:5]) for row in predictions) == len(
        read_rows(generated_dir, "encounters")
    )
    assert all(
        (row.predicted_npi is None) == (row.confidence is None) for row in predictions
    )

    encounters_df = Inputs(spark, generated_dir).encounters()
    test_rows = with_keys(
        encounters_df.filter(is_valid_npi() & (encounters_df.ingest_ts >= CUTOFF))
    ).collect()
    predicted_npis = {row[:2]: row.predicted_npi for row in predictions}
    accuracy = np.mean(
        [
            predicted_npis[r.provider_name, r.practice_site_id] == r.npi
            for r in test_rows
        ]
    )
    assert accuracy >= 0.93
    reported_metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert reported_metrics == pytest.approx((len(test_rows), accuracy))

    modified_dir = copy_with_modified_table(
        generated_dir,
        tmp_path / "data",
        "encounters",
        lambda row: (
            {"treating_provider_npi": NPIS[0]} if row["ingest_ts"] >= CUTOFF else {}
        ),
    )
    rerun_predictions = missing_npi_model(spark, modified_dir).collect()
    assert {row[:2]: row[5:] for row in rerun_predictions} == {
        row[:2]: row[5:] for row in predictions
    }


def test_entities_merge_and_split_with_stable_ids(spark, tmp_path):
    provider_model = MatchWeights(
        -3.0,
        {
            ("surname", "same"): 3.0,
            ("given_name", "same"): 3.0,
            ("given_name", "close"): 1.0,
        },
    )
    site_model = MatchWeights(-2.0, {("street", "same"): 5.0, ("street", "close"): 4.0})
    resolver = EntityResolver(
        spark, str(tmp_path / "entities"), provider_model, site_model, ABBREVIATIONS
    )
    elm, distant_variant, intermediate_variant = [
        address(f"1 {name} St") for name in ("Elmwood", "Elmwxxx", "Elmwxod")
    ]
    elm_suite = address("1 Elmwood St", "Suite 2")

    def load_batch(batch_id, *encounters):
        data_dir = write_tables(
            tmp_path / f"load{batch_id}", encounters=list(encounters)
        )
        resolver.load(batch_id, Inputs(spark, data_dir).records())
        return resolver.current().collect()

    first_snapshot = load_batch(
        1,
        *[make_encounter_row(NPIS[0], "Ana Velk", elm)] * 5,
        make_encounter_row(None, "Dr. Ane Velk", elm),
        make_encounter_row(None, "Bo Marn", distant_variant),
        make_encounter_row(None, "Staff", elm_suite),
    )
    assert (
        len({row.entity_id for row in first_snapshot if row.entity_type == "site"}) == 3
    )
    initial_ids = {
        row.name_key: row.entity_id
        for row in first_snapshot
        if row.entity_type == "provider"
    }
    assert (
        initial_ids["DR. ANE VELK"] == initial_ids["ANA VELK"] != initial_ids["BO MARN"]
    )

    second_snapshot = load_batch(
        2,
        make_encounter_row(NPIS[1], "Ane Velk", intermediate_variant),
        make_encounter_row(NPIS[2], "Marn, Bo", elm),
    )
    site_rows = [row for row in second_snapshot if row.entity_type == "site"]
    assert sorted(row.change for row in site_rows) == ["kept", "kept", "merged", "new"]
    assert len({row.entity_id for row in site_rows}) == 2
    providers = {
        (row.provider_npi, row.name_key): row for row in second_snapshot if row.name_key
    }
    assert providers[NPIS[0], "ANA VELK"].entity_id == initial_ids["ANA VELK"]
    assert providers[None, "DR. ANE VELK"].change == "split"
    assert (
        providers[None, "DR. ANE VELK"].entity_id
        == providers[NPIS[1], "ANE VELK"].entity_id
    )
    assert providers[NPIS[2], "BO MARN"].entity_id == initial_ids["BO MARN"]
    assert sorted(load_batch(2, make_registry_row(None)), key=repr) == sorted(
        second_snapshot, key=repr
    )

    view_df = resolver.view().orderBy("name_key")
    assert view_df.select(
        "name_key", "provider_npi", "line1", "line2", "record_count"
    ).collect() == [
        ("ANA VELK", NPIS[0], "1 ELMWOOD ST", None, 5),
        ("ANE VELK", NPIS[1], "1 ELMWOOD ST", None, 2),
        ("BO MARN", NPIS[2], "1 ELMWOOD ST", None, 2),
        ("STAFF", None, "1 ELMWOOD ST", "STE 2", 1),
    ]


def test_incremental_load_rewrites_only_affected_rows_and_matches_full_load(
    spark, generated_dir, tmp_path
):
    weights = {
        ("surname", "same"): 2.0,
        ("given_name", "same"): 2.0,
        ("place", "door"): 2.0,
    }
    models = MatchWeights(-3.0, weights), MatchWeights(-2.0, {("street", "close"): 4.0})
    incremental_resolver, full_resolver = [
        EntityResolver(spark, str(tmp_path / name), *models, ABBREVIATIONS)
        for name in "ab"
    ]
    records_df = Inputs(spark, generated_dir).records()
    is_late = pmod(F.hash(*records_df.columns), lit(100)) == 0
    incremental_resolver.load(1, records_df.filter(~is_late))
    incremental_resolver.load(2, records_df.filter(is_late))
    full_resolver.load(1, records_df)

    def collect_clusters(resolver):
        member = struct("record_key", "record_count")
        members_df = resolver.current().groupBy("entity_id").agg(collect_list(member))
        return {frozenset(row[1]) for row in members_df.collect()}

    assert collect_clusters(incremental_resolver) == collect_clusters(full_resolver)
    for table in (incremental_resolver.providers, incremental_resolver.sites):
        assert 0 < table.batch(2).count() < 1.2 * records_df.filter(is_late).count()


def test_candidate_pairs_are_bounded_for_placeholder_name_at_many_sites(spark):
    address_col = expr(
        "named_struct('house', string(id % 40), 'street', string(id), 'unit', string(null),"
        " 'area', '01234', 'city', 'VELDEN')"
    )
    missing_npi_df = spark.range(3_000).select(
        lit(None).cast("string").alias("provider_npi"),
        lit("ON CALL").alias("name"),
        col("id").cast("string").alias("site"),
        expr("named_struct('given', 'ON', 'surname', 'CALL')").alias("person"),
        lit("SURGERY").alias("specialty"),
        address_col.alias("place"),
    )
    known_npi_df = missing_npi_df.withColumn("provider_npi", col("site"))
    assert 3_000 <= candidate_pairs(missing_npi_df, known_npi_df).count() <= 8 * 3_000


def test_probabilistic_mastering_recovers_masked_npis(spark, generated_dir, tmp_path):
    masked_npis, rng = {}, random.Random(9)

    def randomly_mask_npi(row):
        if (
            rng.random() > 0.05
            or len((row["treating_provider_name"] or "").split()) < 2
        ):
            return {}
        tagged_name = row["treating_provider_name"].strip() + "." * (
            len(masked_npis) + 1
        )
        masked_npis[len(masked_npis) + 1] = row["treating_provider_npi"]
        return {"treating_provider_npi": None, "treating_provider_name": tagged_name}

    data_dir = copy_with_modified_table(
        generated_dir, tmp_path, "encounters", randomly_mask_npi
    )
    result_df = probabilistic_mastering(spark, data_dir)
    mentions = result_df.filter("entity_type = 'provider'").collect()
    npi_by_entity = {
        row.entity_id: row.provider_npi for row in mentions if row.provider_npi
    }
    assert len(npi_by_entity) == len(
        {row.provider_npi for row in mentions if row.provider_npi}
    )

    # The number of trailing periods in a name identifies the masked NPI. Matching ignores periods.
    tagged_rows = [
        (len(max(re.findall(r"\.+", r.name_key or ""), default="")), r)
        for r in mentions
    ]
    npi_pairs = [
        (masked_npis[period_count], npi_by_entity.get(row.entity_id))
        for period_count, row in tagged_rows
        if period_count > 1 and masked_npis[period_count] in npi_by_entity.values()
    ]
    linked_pairs = [
        (expected, predicted) for expected, predicted in npi_pairs if predicted
    ]
    assert len(npi_pairs) > 500
    assert len(linked_pairs) >= 0.85 * len(npi_pairs)
    assert (
        np.mean([expected == predicted for expected, predicted in linked_pairs]) >= 0.97
    )
