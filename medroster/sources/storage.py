"""Folder and Parquet table utilities for any Hadoop-compatible file system.

Intermediate results are written to the shared folder set by `spark.checkpoint.dir`, so they
survive executor loss. This module only deletes paths that it created.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from medroster.session import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Intermediate tables are grouped in a subfolder that is unique to this process.
_MATERIALIZED_SUBFOLDER = f"steps-{uuid.uuid4().hex}"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="medroster-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{shared_folder(spark)}/medroster/{label}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the folder for a job's tables: `out_dir` if given, otherwise a new unique path."""
    return out_dir.rstrip("/") if out_dir else new_folder(spark, "job")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire Parquet table, regardless of the session's partition overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` with `write_table` and return a DataFrame that reads it back."""
    write_table(df, path, partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    # Restore the column order, since Spark puts partition columns last.
    return stored_df.select(*df.columns) if partition_by else stored_df


def save_schema(df: DataFrame, path: str) -> None:
    """Save the schema of `df` alongside the table just written from it, for `read_table`."""
    write_text_file(
        df.sparkSession, f"{path}/_schema.json", df.schema.json(), replace=True
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, using its saved schema, if any, to avoid a schema inference job."""
    schema_json = read_text_file(spark, f"{path}/_schema.json")
    reader = (
        spark.read.schema(StructType.fromJson(json.loads(schema_json)))
        if schema_json
        else spark.read
    )
    return reader.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back, so a reused result is computed once.

    Besides truncating the lineage, this gives the optimizer accurate size statistics, so it can
    choose between a broadcast and a shuffle join before shuffling the other side.
    """
    folder = new_folder(df.sparkSession, f"{_MATERIALIZED_SUBFOLDER}/step")
    materialized_df = overwrite(df, folder)
    _MATERIALIZED_PATHS[materialized_df] = folder
    return materialized_df


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    return materialized_df, observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files behind DataFrames from `materialize`. They must no longer be in use."""
    for df in dfs:
        _delete(df.sparkSession, _MATERIALIZED_PATHS.pop(df))


def cleanup_materialized(spark: SparkSession) -> None:
    """Delete all data materialized by this process. Write out any dependent results first."""
    _delete(spark, f"{shared_folder(spark)}/medroster/{_MATERIALIZED_SUBFOLDER}")


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` and delete it on exit, for large intermediates and long-running jobs."""
    path = new_folder(df.sparkSession, "temporary")
    try:
        yield overwrite(df, path)
    finally:
        _delete(df.sparkSession, path)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def write_text_file(
    spark: SparkSession, path: str, text: str = "", replace: bool = False
) -> None:
    """Write a small text file, failing if it already exists unless `replace` is set."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, replace)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _delete(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@cache
def _get_hadoop_handles(context: SparkContext):
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
