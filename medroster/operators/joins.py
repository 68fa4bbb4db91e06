"""Equi-joins for inputs with skewed or null join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from medroster.operators.columns import repartition_across_cores
from medroster.operators.hot_keys import estimate_salt_buckets
from medroster.sources.storage import fits_broadcast


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    keys_like: DataFrame | None = None,
    paired: bool = False,
    spread_by: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `facts` to `lookup`, salting the hot keys of `facts` to distribute them across tasks.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which is not the
    case for an aggregated lookup. Hot keys are therefore detected up front and split into salt
    buckets, with their lookup rows replicated to each bucket. Falls back to a plain join if no key
    is hot or the lookup is small enough for Spark to broadcast.

    `how` is inner, left, left_semi or left_anti; `where` is an additional join condition. Skew
    detection rereads `facts`, so pass a scan or a materialized table, or supply one with the same
    key distribution as `keys_like`. Set `paired` if a key has about as many rows in `lookup` as in
    `facts`. The salt is derived from the partition id and the `spread_by` columns (default: all).

    Set `tasks` when the inputs are much larger than Spark estimates, such as after an `explode`.
    This prevents broadcasting and forces a sort-merge join with at least that many tasks.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    keys = [on] if isinstance(on, str) else list(on)

    def join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        if tasks:
            left, right = [
                repartition_across_cores(side, *join_keys, tasks=tasks).hint("merge")
                for side in (left, right)
            ]
        return _join(left, right, join_keys, how, where)

    sample_source = facts if keys_like is None else keys_like
    can_broadcast = not paired and not tasks and fits_broadcast(lookup)
    num_buckets = (
        None if can_broadcast else estimate_salt_buckets(sample_source, keys, paired)
    )
    if num_buckets is None:
        return join(facts, lookup, keys)

    # The partition id distributes duplicate rows and, unlike rand(), is stable across task retries.
    row_hash = xxhash64(
        spark_partition_id(), *(facts.columns if spread_by is None else spread_by)
    )
    fact_salt = when(
        num_buckets > 1, pmod(row_hash, num_buckets).cast("int")
    ).otherwise(0)
    lookup_salt = explode(sequence(lit(0), num_buckets - 1))
    salt_col = f"_salt_{keys[0]}"
    salted = facts.withColumn(salt_col, fact_salt)
    replicated = lookup.withColumn(salt_col, lookup_salt)
    if paired and not tasks:
        salted = repartition_across_cores(salted, *keys, salt_col)
    return join(salted, replicated, [*keys, salt_col]).drop(salt_col)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, so null keys match. The key columns are taken from `left`."""
    return _join(left, right, on, how, where=None, null_safe=True)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
    null_safe: bool = False,
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        equal_null(key, right_key) if null_safe else col(key) == col(right_key)
        for key, right_key in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*right_aliases.values())
