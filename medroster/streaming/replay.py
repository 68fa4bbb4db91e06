"""Replay stored tables through a streaming job for backfills or testing.

The tables are split into batches (deliveries) in arrival order. After each batch lands, the job
processes all available data and stops, so each later batch also resumes it from its checkpoint.
Replaying into the same directory again delivers exactly the rows added since the last replay.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit

from medroster.session import run_concurrently
from medroster.sources.json_lines import land_lines, read_lines, stream_lines
from medroster.sources.loads import Batch, LoadLog
from medroster.sources.storage import exists, write_text_file, write_table
from medroster.streaming.job import StreamJob

DELIVERIES = 3


class _FileFormat(NamedTuple):
    """A file format's ordering column, writer, batch reader and streaming reader."""

    order: str
    land: Callable[[DataFrame, str], None]
    read: Callable[[DataFrame, str], DataFrame]
    stream: Callable[[DataFrame, str], DataFrame]


_PARQUET = _FileFormat(
    "ingest_ts",
    write_table,
    lambda df, path: df.sparkSession.read.schema(df.schema).parquet(path),
    lambda df, landing_dir: df.sparkSession.readStream.schema(df.schema).parquet(
        f"{landing_dir}/*"
    ),
)
_JSON_LINES = _FileFormat(
    "line_id",
    land_lines,
    lambda df, path: read_lines(df.sparkSession, path),
    lambda df, landing_dir: stream_lines(df.sparkSession, landing_dir),
)


def delivery_number(
    table: DataFrame, order_col: str, deliveries: int = DELIVERIES
) -> Column:
    """Assign rows to `deliveries` equal-width bins of a non-null timestamp or numeric column."""
    position = col(order_col).cast("double")
    low, high = [
        bound or 0.0 for bound in table.agg(F.min(position), F.max(position)).first()
    ]
    return least(
        floor((position - low) * deliveries / (high - low or 1)), lit(deliveries - 1)
    )


def replay(
    job: StreamJob, *tables: DataFrame, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay each table as a Parquet stream, batched by `ingest_ts`; return the job's result."""
    return _replay(job, tables, deliveries, _PARQUET)


def replay_lines(
    job: StreamJob, *tables: DataFrame, deliveries: int = DELIVERIES
) -> DataFrame:
    """Replay each table of raw lines as a JSON-lines stream; return the job's result."""
    return _replay(job, tables, deliveries, _JSON_LINES)


def _replay(
    job: StreamJob,
    tables: Sequence[DataFrame],
    deliveries: int,
    file_format: _FileFormat,
) -> DataFrame:
    spark = job.spark
    landing_dirs = [f"{job.folder}/inbox/{i}" for i in range(len(tables))]

    def write_batch(batch: Batch, table: DataFrame, landing_dir: str) -> None:
        batch_df = table.filter(batch.holds)
        if batch.is_recount:
            prior_batches = [
                file_format.read(table, f"{landing_dir}/{i}")
                for i in range(1, batch.number)
            ]
            batch_df = batch_df.select(prior_batches[0].columns).exceptAll(
                reduce(DataFrame.union, prior_batches)
            )
        file_format.land(batch_df, f"{landing_dir}/{batch.number}")

    order_values = reduce(
        DataFrame.union, [table.select(file_format.order) for table in tables]
    )
    load_log = LoadLog(spark, f"{job.folder}/loads", file_format.order)
    for batch in load_log.batches(
        order_values, delivery_number(order_values, file_format.order, deliveries)
    ):
        # The marker file prevents a landed batch from being written again as new files.
        marker_path = f"{job.folder}/delivered/{batch.number}"
        if not exists(spark, marker_path):
            run_concurrently(
                spark,
                [
                    partial(write_batch, batch, *args)
                    for args in zip(tables, landing_dirs)
                ],
            )
            write_text_file(spark, marker_path)
        job.start(*map(file_format.stream, tables, landing_dirs)).awaitTermination()
    return job.result()
