"""Stable entity id assignment across clustering runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from medroster.functions.aggregates import first_by, most_frequent
from medroster.operators.joins import skew_join
from medroster.sources.storage import materialize


def carry_over_ids(
    members: DataFrame, previous: DataFrame | None, new_id: Column
) -> DataFrame:
    """Assign an `entity_id` to each `cluster` of `members`, reusing `previous` ids where possible.

    Both inputs have one row per `record_key`, and `members` rows are weighted by `record_count`.
    Each previous id passes to the cluster with the largest share of its records. A cluster that
    inherits several ids keeps the one with the largest overlap, and one that inherits none gets
    `new_id`, an expression over `cluster`. Each member also gets `previous_entity_id` and `change`:

    - `new`: it had no previous id;
    - `kept`: its id is unchanged;
    - `merged`: its entity was merged into a larger one, and the previous id is retired;
    - `split`: it was split from its entity, whose id passed to another cluster.

    If `previous` is None, `members` must already have `previous_entity_id` and be cheap to read
    more than once; `record_key` is not required. Ids are resolved per previous id and cluster, and
    only the few changed assignments are joined back to existing members.
    """
    if previous is not None:
        previous_ids = previous.select(
            "record_key", col("entity_id").alias("previous_entity_id")
        )
        members = materialize(members.join(previous_ids, "record_key", "left"))
    is_new = isnull("previous_entity_id")
    group_keys = ["previous_entity_id", "cluster"]
    overlaps = materialize(
        members.filter(~is_new)
        .groupBy(*group_keys)
        .agg(F.sum("record_count").alias("overlap"))
    )
    successors = materialize(
        overlaps.groupBy("previous_entity_id").agg(
            first_by(-col("overlap"), "cluster")["cluster"].alias("heir"),
            F.max("overlap").alias("overlap"),
        )
    )
    inherited_ids = materialize(
        successors.groupBy(col("heir").alias("cluster")).agg(
            most_frequent("previous_entity_id", "overlap").alias("inherited_id")
        )
    )

    def with_entity_id(df: DataFrame) -> DataFrame:
        joined = skew_join(df, inherited_ids, "cluster", "left")
        return joined.select(
            *df.columns, coalesce("inherited_id", new_id).alias("entity_id")
        )

    reassigned = materialize(
        with_entity_id(overlaps.select(*group_keys)).filter(
            "entity_id != previous_entity_id"
        )
    )
    change_type = when(col("heir") == col("cluster"), "merged").otherwise("split")
    changes = materialize(
        skew_join(reassigned, successors, "previous_entity_id").select(
            *reassigned.columns, change_type.alias("change")
        )
    )
    existing_members = (
        skew_join(members.filter(~is_new), changes, group_keys, "left")
        .withColumn("entity_id", coalesce("entity_id", "previous_entity_id"))
        .withColumn("change", coalesce("change", lit("kept")))
    )
    return existing_members.unionByName(
        with_entity_id(members.filter(is_new)).withColumn("change", lit("new"))
    )
