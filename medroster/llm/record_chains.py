"""Find the candidate records reachable from the start of each file using pointer jumping.

No task traverses a whole file. Files are split into regions, and each region first computes the
exit offset of its candidates. Only these exits take part in distributed pointer jumping, which
needs O(log n) rounds for a file with n regions. Each region then marks the records reachable from
its actual entry offset.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from medroster.llm.rows import store, store_with_metrics
from medroster.operators.joins import skew_join

REGION_BYTES = 16 * 1024 * 1024


def reachable_from_start(
    candidates: DataFrame, region_bytes: int = REGION_BYTES
) -> DataFrame:
    """Return the candidates reachable from offset 0 by following `successor`.

    `candidates` must be materialized, with `file`, `offset` and a `successor` above `offset`.
    """
    regions = candidates.withColumn("region", expr(f"offset div {region_bytes}"))
    by_region = regions.select("file", "region", "offset", "successor").groupBy(
        "file", "region"
    )
    exits = store(
        by_region.applyInArrow(
            lambda region: _find_region_exits(region, region_bytes),
            "file string, offset bigint, target bigint",
        )
    )
    entries = _find_region_entries(exits).withColumn("is_entry", lit(True))
    flagged = regions.join(entries, ["file", "offset"], "left")
    reachable = flagged.groupBy("file", "region").applyInArrow(
        _follow_chain, flagged.schema
    )
    return reachable.select(*candidates.columns)


def _find_region_entries(exits: DataFrame) -> DataFrame:
    """Return the offsets at which each file's chain, starting from 0, enters a region.

    After k rounds, each jump spans 2 ** k regions and the first 2 ** k entries are known.
    """
    targets = exits.select("file", col("target").alias("offset"))
    from_start = exits.filter(col("offset") == 0)
    jumps = exits.join(targets.distinct(), ["file", "offset"], "left_semi").unionByName(
        from_start
    )
    entries = from_start.select("file", "offset")
    while True:
        jumps, metrics = store_with_metrics(
            jumps, unfinished=count_if(col("offset") == 0)
        )
        if not metrics["unfinished"]:
            return entries
        next_entries = entries.join(jumps, ["file", "offset"]).select("file", "target")
        entries = store(entries.union(next_entries))
        doubled = skew_join(
            jumps, jumps.toDF("file", "target", "beyond"), ["file", "target"]
        )
        jumps = doubled.select("file", "offset", col("beyond").alias("target"))


def _find_region_exits(region: pa.Table, region_bytes: int) -> pa.Table:
    """Return the first offset outside the region for each candidate whose chain leaves it."""
    region, pointers = _index_successors(region)
    while not np.array_equal(pointers, pointers[pointers]):
        pointers = pointers[pointers]
    targets = region["successor"].to_numpy()[pointers]
    exits = region.select(["file", "offset"]).append_column("target", pa.array(targets))
    return exits.filter(targets // region_bytes > region["region"].to_numpy())


def _follow_chain(region: pa.Table) -> pa.Table:
    region, pointers = _index_successors(region)
    reachable = region["is_entry"].is_valid().to_numpy() | (
        region["offset"].to_numpy() == 0
    )
    while not reachable[pointers[reachable]].all():
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return region.filter(reachable)


def _index_successors(region: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the region sorted by offset and the index of each row's successor.

    A row with no successor in the region points to itself.
    """
    region = region.sort_by("offset")
    offsets = region["offset"].to_numpy()
    successors = region["successor"].to_numpy()
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return region, np.where(
        offsets[indices] == successors, indices, np.arange(len(offsets))
    )
