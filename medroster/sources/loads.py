"""Incremental batch loading of a growing table, so that later runs process only new rows."""

import json
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.types import TimestampType

from medroster.sources.commits import CommitLog


class Batch(NamedTuple):
    """The rows matching the predicate `holds`. `last` is their max offset (number or microseconds).

    If `is_recount` is set, rows were added to ranges that had already been processed, and the batch
    reprocesses all previous ranges.
    """

    number: int
    holds: Column
    last: int
    is_recount: bool


class _LoadRange(NamedTuple):
    """The offset range (`after`, `last`]. `rows` is the cumulative row count through `last`."""

    after: int | None = None
    last: int | None = None
    rows: int = 0
    is_recount: bool = False


class LoadLog:
    """Log of the offset ranges emitted for the non-null column `order`, oldest first."""

    def __init__(self, spark: SparkSession, path: str, order: str = "ingest_ts"):
        self.log = CommitLog(spark, path)
        self.order = order

    def batches(self, df: DataFrame, batch_key: Column) -> Iterator[Batch]:
        """Replay the last batch, which may not have finished, then yield batches of new rows.

        New rows form one batch per value of `batch_key`, which must have low cardinality and
        increase with `order`. Each range is logged before it is yielded, so a batch number always
        identifies the same rows. At least one batch is yielded, even if it is empty.
        """
        is_timestamp = isinstance(df.schema[self.order].dataType, TimestampType)
        last_range = _LoadRange()
        for commit in self.log.live():
            last_range = _LoadRange(*json.loads(commit.batch_id))
            yield self._batch(commit.version, last_range, is_timestamp)

        is_loaded = self._batch(0, _LoadRange(last=last_range.last), is_timestamp).holds
        offset = unix_micros(self.order) if is_timestamp else col(self.order)
        stats_df = df.groupBy(is_loaded, when(~is_loaded, batch_key)).agg(
            F.max(offset), F.count("*")
        )
        ranges = []
        high_water_mark = last_range.last
        total_rows = 0
        for loaded, _, max_offset, count in sorted(
            stats_df.collect(), key=lambda row: row[2]
        ):
            total_rows += count
            if not loaded:
                ranges.append(_LoadRange(high_water_mark, max_offset, total_rows))
                high_water_mark = max_offset
            elif count > last_range.rows:
                ranges.append(
                    _LoadRange(None, high_water_mark, total_rows, is_recount=True)
                )
        for load_range in ranges or [_LoadRange()] * (not self.log.last_version()):
            batch_number = self.log.last_version() + 1
            self.log.add(batch_number, json.dumps(load_range), since=1)
            yield self._batch(batch_number, load_range, is_timestamp)

    def _batch(
        self, batch_number: int, load_range: _LoadRange, is_timestamp: bool
    ) -> Batch:
        """Build a batch with a plain range predicate, so pushdown can skip unrelated row groups."""
        order_col = col(self.order)
        to_bound = timestamp_micros if is_timestamp else lit
        predicate = (
            lit(False)
            if load_range.last is None
            else order_col <= to_bound(lit(load_range.last))
        )
        if load_range.after is not None:
            predicate &= order_col > to_bound(lit(load_range.after))
        return Batch(
            batch_number, predicate, load_range.last or 0, load_range.is_recount
        )
