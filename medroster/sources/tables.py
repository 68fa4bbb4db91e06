"""Versioned tables on plain Parquet, with atomic and idempotent batch writes.

Each batch is written to a new `version=N` folder and becomes visible on commit. A job that fails
mid-write therefore leaves the table unchanged, and a replayed batch is detected by its ID. Small
folders are compacted as they accumulate, so readers open a bounded number. Old versions are never
deleted here; those superseded by a compaction can be expired once no reader needs them.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    desc,
    equal_null,
    lit,
    pmod,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, StructType

from medroster.operators.joins import null_safe_join
from medroster.sources.commits import BatchId, Commit, CommitLog
from medroster.sources.storage import (
    estimated_bytes,
    fits_broadcast,
    read_text_file,
    temporary_table,
    write_text_file,
    write_table,
)

# The hash bucket IDs for a set of rows, or None if unknown.
Buckets = list[int] | None


class AppendTable:
    """An append-only table that commits each batch atomically and exactly once.

    It can be partitioned by a low-cardinality column, or hash-partitioned into `buckets` on any.
    """

    max_folders = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        buckets: int = 0,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.log = CommitLog(spark, path)
        self.bucket = pmod(F.hash(partition_by), lit(buckets)) if buckets else None
        self._partition, self._derived = partition_by, {}
        if buckets:
            self._partition = f"bucket_of_{buckets}"
            self._derived = {self._partition: self.bucket}

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.log.last_version() > 0

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the given batch has been committed."""
        return self.log.find(batch_id) is not None

    def append(self, batch_id: BatchId, df: DataFrame) -> None:
        """Append a batch unless it is already committed, then compact if needed."""
        if not self.has(batch_id):
            self._commit(batch_id, df)
        commits = self.log.live()
        if len(commits) > self.max_folders:
            self._compact(commits)

    def batch(self, batch_id: BatchId) -> DataFrame:
        """Return the rows written by a batch (its change feed)."""
        return self._scan(self._live_commits(batch_id)[-1:]).drop("version")

    def buckets_of(self, batch_id: BatchId) -> Buckets:
        """Return the hash buckets a batch wrote to, parsed from its partition folder names."""
        if self.bucket is None:
            return None
        folders = {file.split("/")[-2] for file in self.batch(batch_id).inputFiles()}
        return sorted(int(folder.partition("=")[2]) for folder in folders)

    def read(self, as_of: BatchId | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot just after batch `as_of`."""
        return self._merged(self._live_commits(as_of))

    def partitions_of(self, filter_df: DataFrame) -> DataFrame:
        """Read the partitions whose values occur in `filter_df`, or the whole table if small."""
        df = self.read()
        return (
            df
            if fits_broadcast(df)
            else self._scan(self.log.live(), filter_df).drop("version")
        )

    def _live_commits(self, as_of: BatchId | None) -> list[Commit]:
        if as_of is None:
            return self.log.live()
        commit = self.log.find(as_of)
        return self.log.live(commit.version) if commit else []

    def _commit(
        self, batch_id: BatchId, df: DataFrame, since: int | None = None
    ) -> None:
        version = self.log.last_version() + 1
        folder = f"{self.path}/version={version}"
        df = df.withColumns(self._derived)
        partition_cols = list(filter(None, [self._partition]))
        if since or self._derived:
            df = df.hint("rebalance", *partition_cols)
        write_table(df, folder, partition_cols)
        write_text_file(self.spark, f"{folder}/_schema.json", df.schema.json())
        self.log.add(version, batch_id, since)

    def _compact(self, commits: Sequence[Commit]) -> None:
        """Compact the newest folders, stopping at the first that is over twice their total size.

        A large table is therefore rewritten only once its changes reach half its size.
        """
        sizes = [estimated_bytes(self._scan([commit])) for commit in commits]
        start = len(commits) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._commit(
            commits[-1].batch_id, self._merged(commits[start:]), commits[start].since
        )

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        """Merge the given commits into a single snapshot."""
        return self._scan(commits).drop("version")

    def _scan(
        self,
        commits: Sequence[Commit],
        filter_df: DataFrame | None = None,
        buckets: Buckets = None,
    ) -> DataFrame:
        """Scan the commits, including `version`, pruned to the partitions found in `filter_df`."""
        if not commits:
            raise FileNotFoundError(f"No such commit in {self.path}")
        folders = [f"{self.path}/version={commit.version}" for commit in commits]
        schema_json = read_text_file(self.spark, f"{folders[-1]}/_schema.json")
        schema = StructType.fromJson(json.loads(schema_json)).add(
            "version", IntegerType()
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        if filter_df is not None and self.partition_by in filter_df.columns:
            partition = col(self._partition)
            values = buckets
            if values is None:
                rows = (
                    filter_df.withColumns(self._derived)
                    .select(partition)
                    .distinct()
                    .collect()
                )
                values = [value for (value,) in rows]
            df = df.filter(
                partition.isin(values) | (partition.isNull() & (None in values))
            )
        return df.select(
            *[name for name in schema.names if not name.startswith("bucket_of_")]
        )


class KeyedTable(AppendTable):
    """An insert-only table with one row per key. Key comparison is null-safe.

    The partition column, if any, must be a key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: str | None = None,
        buckets: int = 0,
    ):
        super().__init__(spark, path, partition_by, buckets)
        self.keys = list(keys)

    def lookup(self, filter_df: DataFrame, buckets: Buckets = None) -> DataFrame:
        """Return the current rows that match `filter_df` on all key columns it contains.

        If `filter_df` has few keys, adaptive execution broadcasts them to avoid shuffling the
        table. Passing the `buckets` of `filter_df` skips the scan needed to compute them.
        """
        keys_df = filter_df.select(
            *[key for key in self.keys if key in filter_df.columns]
        ).distinct()
        commits = self.log.live()
        df = self._scan(commits, keys_df, buckets)
        return self._current(
            null_safe_join(df, keys_df, keys_df.columns, "left_semi"), commits
        )

    def covering(self, keys_df: DataFrame, buckets: Buckets = None) -> DataFrame:
        """Return a superset of the `lookup` result for the materialized key columns `keys_df`.

        A lookup does not pay off once `keys_df` is half the size of the table's keys, so the
        matching partitions are then read in full.
        """
        commits = self.log.live()
        existing_keys_df = self._scan(commits).select(keys_df.columns)
        if 2 * estimated_bytes(keys_df) >= estimated_bytes(existing_keys_df):
            return self._current(self._scan(commits, keys_df, buckets), commits)
        return self.lookup(keys_df, buckets)

    @contextmanager
    def beside(
        self, batch: DataFrame, on: Sequence[str] = ()
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the batch and a superset of the current rows matching its key, or key subset `on`.

        A small table is read in full. A large table uses a key lookup, for which the batch is
        staged so that it is computed only once.
        """
        commits = self.log.live()
        df = self._scan(commits)
        if fits_broadcast(df):
            yield batch, self._current(df, commits)
            return
        with staged_for(batch, self) as (staged_df, [buckets]):
            yield staged_df, self.covering(
                staged_df.select(*(on or self.keys)), buckets
            )

    def insert_unseen(self, batch_id: BatchId, df: DataFrame) -> None:
        """Insert the rows whose keys are not yet in the table. Keys must be unique in `df`."""
        if self.has(batch_id) or not self.exists():
            self.append(batch_id, df)
            return
        with self.beside(df) as (source_df, target_df):
            target_keys_df = target_df.select(*self.keys)
            self.append(
                batch_id,
                null_safe_join(source_df, target_keys_df, self.keys, "left_anti"),
            )

    def _current(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Return the current row for each key in `df`, which was scanned from `commits`."""
        return df.drop("version")


class UpsertTable(KeyedTable):
    """A merge-on-read table with one row per key that later batches can update.

    A batch writes only the changed rows, and readers select the latest row for each key.
    """

    def upsert(self, batch_id: BatchId, df: DataFrame) -> None:
        """Upsert `df`, whose keys must be unique. Replaying a batch leaves the data unchanged."""
        self.append(batch_id, df)

    def merge(
        self,
        batch_id: BatchId,
        partials_df: DataFrame,
        aggregates: Sequence[Column],
        replace: bool = False,
    ) -> None:
        """Merge partial aggregates into the existing rows by key and upsert the changed rows.

        `aggregates` has one expression per non-key column, aliased to that column's name. Each must
        be associative and commutative, like sum or min. With `replace`, `partials_df` is treated as
        the complete data for its keys, and their existing values are overwritten.
        """
        incoming_df = partials_df.groupBy(*self.keys).agg(*aggregates)
        if self.has(batch_id) or not self.exists():
            self.upsert(batch_id, incoming_df)
            return
        if replace:
            self.upsert(batch_id, incoming_df.subtract(self.read()))
            return
        value_cols = [name for name in incoming_df.columns if name not in self.keys]
        # Aggregating old numeric values per column allows hash aggregation; a struct forces a sort.
        old_values = [
            F.max(when(col("_is_stored"), col(c))).alias(c) for c in value_cols
        ]
        with self.beside(incoming_df) as (source_df, target_df):
            merged_df = (
                source_df.withColumn("_is_stored", lit(False))
                .unionByName(target_df.withColumn("_is_stored", lit(True)))
                .groupBy(*self.keys)
                .agg(
                    *aggregates,
                    when(bool_or("_is_stored"), struct(*old_values)).alias("_old"),
                )
            )
            changed_df = merged_df.filter(~equal_null("_old", struct(*value_cols)))
            self.upsert(batch_id, changed_df.drop("_old"))

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        base_df = self._scan(commits[:1]).drop("version")
        if len(commits) == 1:
            return base_df
        # Rank only the changed rows; the bulk of the table needs just an anti-join.
        changes_df = self._scan(commits[1:])
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(self._current(changes_df, commits[1:]))

    def _current(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("version"))
            )
            df = df.withColumn("_age", row_num).filter(col("_age") == 1)
        return df.drop("_age", "version")


@contextmanager
def staged_for(
    batch: DataFrame, *tables: KeyedTable
) -> Iterator[tuple[DataFrame, list[Buckets]]]:
    """Yield the batch as a `temporary_table`, with its buckets in each table observed on write."""
    observations = {}
    for table in tables:
        if table.bucket is not None and table.partition_by in batch.columns:
            observations[table] = Observation()
            batch = batch.observe(
                observations[table], collect_set(table.bucket).alias("buckets")
            )
    with temporary_table(batch) as staged_df:
        yield staged_df, [
            observations[t].get["buckets"] if t in observations else None
            for t in tables
        ]
