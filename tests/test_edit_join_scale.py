"""Test how the edit distance join partitions a large block. Street names are synthetic."""

import re

from pyspark.sql.functions import col, concat, lit, md5, substring

from medroster.operators import edit_join
from medroster.sources.storage import materialize


def test_signature_join_avoids_broadcast_and_scales_partition_count(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(edit_join, "materialize", explain_and_materialize)
    monkeypatch.setattr(edit_join, "SIGNATURES_PER_TASK", 1_000, raising=False)
    street_name = substring(md5(col("id").cast("string")), 1, 12)
    reference_df = spark.range(300).select(
        lit("VELDEN").alias("town"), street_name.alias("street")
    )
    misspelled_df = reference_df.select(
        "town", concat("street", lit("X")).alias("spelling")
    )
    pairs = edit_join.edit_distance_join(
        misspelled_df, reference_df, ["town"], ("spelling", "street")
    ).collect()
    assert len(pairs) == 300 and all(
        pair.spelling == pair.street + "X" for pair in pairs
    )

    plans = capsys.readouterr().out
    assert not re.search(r"BroadcastHashJoin .*_signature", plans)
    partition_counts = re.findall(r"hashpartitioning\(.*_signature.*, (\d+)\)", plans)
    assert (
        len(partition_counts) == 2
        and min(map(int, partition_counts)) >= 300 * 195 / 1_000
    )
