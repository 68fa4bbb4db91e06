"""Tests for storage size and ID assignment in incremental entity resolution, on synthetic data."""

import random
from collections import Counter

from medroster.learning import entities
from medroster.learning.weights import MatchWeights
from medroster.sources import storage
from medroster.sources.inputs import Inputs
from tests.samples import (
    ABBREVIATIONS,
    address,
    make_valid_npi,
    make_encounter_row,
    write_tables,
)

PROVIDER_MODEL = MatchWeights(
    -3.0,
    {("surname", "same"): 2.0, ("given_name", "same"): 2.0, ("place", "door"): 2.0},
)
SITE_MODEL = MatchWeights(-2.0, {("street", "close"): 4.0})


def run_resolver(spark, work_dir, loads):
    work_dir.mkdir(exist_ok=True)
    resolver = entities.EntityResolver(
        spark, str(work_dir / "entities"), PROVIDER_MODEL, SITE_MODEL, ABBREVIATIONS
    )
    for load_number, encounters in enumerate(loads, 1):
        data_dir = write_tables(work_dir / f"load{load_number}", encounters=encounters)
        resolver.load(load_number, Inputs(spark, data_dir).records())
    return resolver


def get_parquet_size_bytes(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_loads_write_under_400_bytes_per_mention(spark, tmp_path, monkeypatch):
    rng = random.Random(3)

    def make_random_word():
        return "".join(rng.choices("BCDFGKLMNPRSTAEIOU", k=8))

    addresses = [
        address(f"{number} {make_random_word()} St") for number in range(1, 301)
    ]
    encounters = [
        make_encounter_row(
            make_valid_npi(i // 4),
            f"{make_random_word()} {make_random_word()}",
            addresses[i // 100],
        )
        for i in range(30_000)
    ]
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path / "steps"))
    resolver = run_resolver(spark, tmp_path, [encounters[:24_000], encounters[12_000:]])
    bytes_written = get_parquet_size_bytes(tmp_path / "steps") + get_parquet_size_bytes(
        tmp_path / "entities"
    )
    assert resolver.current().count() == len(encounters) + len(addresses)
    assert bytes_written / len(encounters) < 400


def test_full_and_incremental_resolution_assign_same_ids(spark, tmp_path, monkeypatch):
    rng = random.Random(4)

    def make_random_encounter_row():
        street = "Elm" + "".join(rng.choices("ab", k=5))
        addr = address(
            f"{rng.randrange(1, 60)} {street} St", None, f"Town {rng.randrange(12)}"
        )
        name = f"{rng.choice(['Ana', 'Ane', 'A', 'Bo'])} {rng.choice(['Velk', 'Marn', 'Ost'])}"
        npi = rng.choice([None, make_valid_npi(rng.randrange(80))])
        return make_encounter_row(npi, name, rng.choice([addr] * 9 + [None]))

    encounters = [make_random_encounter_row() for _ in range(400)]
    results = []
    for threshold in (0, 2):
        monkeypatch.setattr(entities, "LARGE_LOAD", threshold)
        resolver = run_resolver(
            spark, tmp_path / str(threshold), [encounters[:350], encounters[320:]]
        )
        results.append(
            [Counter(df.collect()) for df in (resolver.current(), resolver.view())]
        )
    assert results[0] == results[1]
    change_types = {
        row.change for row in results[0][0] if row.entity_type == "provider"
    }
    assert change_types == {"new", "kept", "merged", "split"}
