"""Check that approximate jobs stay within their error bounds relative to exact results."""

import math
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    lit,
    log,
    sequence,
    timestamp_seconds,
    when,
)

from medroster.matching.sites import approx_similar_sites
from medroster.operators.frequent import find_frequent_keys
from medroster.quality.sketches import (
    LAG_QUANTILES,
    approx_arrival_lag,
    approx_heavy_keys,
    approx_patient_reach,
    build_monthly_patient_sketches,
    estimate_distinct_patients,
)
from medroster.sources.inputs import Inputs
from medroster.specs import expand_ctes
from tests.comparison import connect


@pytest.fixture(params=["generated_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql, uses="records"):
    return connect(data_dir).sql(expand_ctes(f"-- uses: {uses}\n{sql}")).fetchall()


def test_patient_reach(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """SELECT kind, id, count(*), count(DISTINCT patient_id)
           FROM (SELECT patient_id, unnest(['provider', 'site', 'total']) AS kind,
                        unnest([if(is_valid, npi, NULL), if(has_address, practice_site_id, NULL),
                                'all']) AS id
                 FROM records)
           WHERE patient_id IS NOT NULL AND id IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3] for row in approx_patient_reach(spark, data_dir).collect()
    }
    assert set(estimates) == {row[:3] for row in exact_rows}
    assert all(
        estimates[row[:3]] == pytest.approx(row[3], rel=0.05) for row in exact_rows
    )


def test_sketches_stay_small_and_deduplicate_patients_across_months(spark, awkward_dir):
    seed_df = (
        Inputs(spark, awkward_dir).encounters().filter(length("npi") == 10).limit(1)
    )
    encounters_df = seed_df.withColumn(
        "n", explode(sequence(lit(1), lit(300_000)))
    ).withColumns(
        {
            "patient_id": (col("n") % 100_003).cast("string"),
            "ingest_ts": timestamp_seconds(col("n") * 100),
        }
    )
    sketches_df = build_monthly_patient_sketches(encounters_df)
    assert sketches_df.agg(F.max(length("patients"))).first()[0] < 10_000
    estimates = [
        row.patient_estimate
        for row in estimate_distinct_patients(sketches_df).collect()
    ]
    assert estimates == pytest.approx([100_003] * len(estimates), rel=0.05)


def test_arrival_lag(spark, data_dir):
    lags_by_site = defaultdict(list)
    for site, lag in run_exact_query(
        data_dir,
        """SELECT practice_site_id, (epoch_us(ingest_ts) - epoch_us(encounter_ts)) / 3600e6 AS lag
           FROM records WHERE encounter_ts IS NOT NULL ORDER BY lag""",
    ):
        lags_by_site[site].append(lag)
        lags_by_site["all"].append(lag)
    actual = approx_arrival_lag(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (site, len(v)) for site, v in lags_by_site.items()
    )
    for row in actual:
        lags = lags_by_site[row.practice_site_id]
        n = row.encounter_count
        for name, p in LAG_QUANTILES.items():
            min_rank = math.floor((p - 0.002) * n)
            max_rank = math.ceil((p + 0.002) * n) + 1
            assert lags[max(min_rank, 1) - 1] <= row[name] <= lags[min(max_rank, n) - 1]


def assert_frequent_items(actual, exact_counts, row_count, one_in):
    estimates = {(row.key_type, row.key_value): row.count_estimate for row in actual}
    assert len(estimates) == len(actual)
    assert set(estimates) >= {
        key for key, count in exact_counts.items() if count * one_in >= row_count
    }
    assert all(
        0 <= estimates[key] - exact_counts[key] <= row_count / one_in / 3
        for key in estimates
    )


def test_heavy_keys(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """SELECT unnest(['npi', 'site', 'name']), unnest([npi, practice_site_id, name_key])
           FROM records WHERE NOT from_registry""",
    )
    counts = defaultdict(int)
    for key in exact_rows:
        counts[key] += 1
    counts = {key: count for key, count in counts.items() if key[1] is not None}
    assert_frequent_items(
        approx_heavy_keys(spark, data_dir).collect(), counts, len(exact_rows) // 3, 2000
    )


def test_frequent_keys_when_sketch_overflows(spark):
    key_col = when(col("id") % 2 == 0, floor(log(1.2, col("id") + 1))).otherwise(
        -col("id")
    )
    df = spark.range(0, 200_000, numPartitions=70).select(
        key_col.cast("string").alias("key")
    )
    counts = {("k", key): count for key, count in df.groupBy("key").count().collect()}
    actual = find_frequent_keys(df, {"k": col("key")}, one_in=100).collect()
    assert len(actual) > 5
    assert_frequent_items(actual, counts, 200_000, 100)


def test_similar_sites(spark, data_dir):
    site_addresses = run_exact_query(
        data_dir,
        """SELECT DISTINCT std_site_id,
                  concat(std_line1, '|', std_city, '|', std_state, '|', std_postal, '|', std_line2)
           FROM standard_records WHERE std_line1 IS NOT NULL ORDER BY 1""",
        uses="standard_records",
    )
    trigrams = [
        (site, {text[i : i + 3] for i in range(len(text) - 2)})
        for site, text in site_addresses
    ]
    scored_pairs = [
        (x, y, len(a & b) / len(a | b)) for (x, a), (y, b) in combinations(trigrams, 2)
    ]
    expected = {pair for pair in scored_pairs if pair[2] >= 0.8}
    actual = approx_similar_sites(spark, data_dir).collect()
    assert expected and set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)
