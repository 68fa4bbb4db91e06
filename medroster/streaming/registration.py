"""Streaming jobs that track encounters ingested before their provider's registry record."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from medroster.functions.address import site_id_of
from medroster.functions.aggregates import total
from medroster.functions.dates import MICROS_PER_HOUR, micros_between
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import NPI, SITE
from medroster.operators.joins import skew_join
from medroster.session import run_concurrently
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder
from medroster.sources.tables import AppendTable, KeyedTable, UpsertTable
from medroster.streaming.job import StreamJob
from medroster.streaming.replay import replay

RECHECK_HOURS = 336


class RegistrationCases(StreamJob):
    """Opens a case when encounters reference an unregistered NPI, and closes it on registration.

    Results depend only on `ingest_ts`, so either stream may run ahead. Pending encounters are
    therefore stored as counts per load and re-evaluated if an earlier registry record arrives late.
    A case with no pending encounters left is stored with a zero count and excluded from the result.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.registrations = UpsertTable(spark, f"{job_dir}/registrations", [NPI])
        self.waiting = UpsertTable(spark, f"{job_dir}/waiting", [NPI, "ingest_ts"])
        self.cases = UpsertTable(spark, f"{job_dir}/cases", [NPI])

    def writer(self, registry: DataFrame, encounters: DataFrame) -> DataStreamWriter:
        records = registry.unionByName(encounters).filter(is_valid_npi())
        stream_df = records.select("from_registry", col("npi").alias(NPI), "ingest_ts")
        return stream_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.cases.read().filter(col("waiting_encounters") > 0)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        registry_records = batch_df.filter("from_registry").withColumnRenamed(
            "ingest_ts", "registered_ts"
        )
        self.registrations.merge(
            batch_id, registry_records, [F.min("registered_ts").alias("registered_ts")]
        )

        is_pending = isnull("registered_ts") | (col("registered_ts") > col("ingest_ts"))
        encounter_counts = (
            batch_df.filter(~col("from_registry")).groupBy(NPI, "ingest_ts").count()
        )
        with self._with_registration(encounter_counts) as joined_counts:
            self.waiting.merge(
                batch_id,
                joined_counts.filter(is_pending),
                [F.sum("count").alias("count")],
            )

        changed_npis = [
            t.batch(batch_id).select(NPI) for t in (self.registrations, self.waiting)
        ]
        status = when(isnull(F.min("registered_ts")), "open").otherwise("closed")
        with self._with_registration(
            self.waiting.lookup(DataFrame.union(*changed_npis))
        ) as pending_counts:
            cases = pending_counts.groupBy(NPI).agg(
                F.min(when(is_pending, col("ingest_ts"))).alias("opened_ts"),
                F.min("registered_ts").alias("registered_ts"),
                total("count", is_pending).alias("waiting_encounters"),
                status.alias("case_status"),
            )
            self.cases.upsert(batch_id, cases)

    @contextmanager
    def _with_registration(self, encounter_counts: DataFrame) -> Iterator[DataFrame]:
        with self.registrations.beside(encounter_counts) as (batch_df, registrations):
            yield skew_join(batch_df, registrations, NPI, "left")


class RecheckList(StreamJob):
    """Lists encounters ingested in the `hours` before each registry record for their provider.

    Both sides are partitioned into periods of that length, so a registry record can only match its
    own period and the previous one, and a micro-batch reads only the partitions it touches. A match
    is emitted by the batch in which its second side arrives. Unlike a watermarked stream-stream
    join, this drops no late rows, keeps weeks of encounters out of the state store, and can handle
    skew from a hospital's shared NPI.
    """

    def __init__(self, spark: SparkSession, job_dir: str, hours: int = RECHECK_HOURS):
        super().__init__(spark, job_dir)
        self.reach = hours * MICROS_PER_HOUR
        event_key = [NPI, "registry_ts", "period"]
        self.events = KeyedTable(
            spark, f"{job_dir}/registry_events", event_key, "period"
        )
        self.visits = AppendTable(spark, f"{job_dir}/loaded_encounters", "period")
        self.work_list = AppendTable(spark, f"{job_dir}/work_list")

    def writer(self, registry: DataFrame, encounters: DataFrame) -> DataStreamWriter:
        records = registry.unionByName(encounters).filter(is_valid_npi())
        period = floor(unix_micros("ingest_ts") / self.reach)
        stream_df = records.withColumns({NPI: col("npi"), "period": period})
        return stream_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.work_list.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = (
            batch_df.filter("from_registry")
            .select(NPI, col("ingest_ts").alias("registry_ts"), "period")
            .distinct()
            .withColumn("period", explode(array("period", col("period") - 1)))
        )
        visits = batch_df.filter(~col("from_registry")).select(
            NPI,
            col("ingest_ts").alias("encounter_ingest_ts"),
            col("patient_id").alias("internal_patient_id"),
            "encounter_ts",
            site_id_of().alias(SITE),
            lit(batch_id).cast("bigint").alias("batch"),
            "period",
        )
        write_tasks = [
            partial(self.events.insert_unseen, batch_id, events),
            partial(self.visits.append, batch_id, visits),
        ]
        run_concurrently(self.spark, write_tasks)

        new_events = self.events.batch(batch_id)
        new_visits = self.visits.batch(batch_id)
        old_visits = self.visits.partitions_of(new_events).filter(
            col("batch") < batch_id
        )
        matches = self._pick(new_visits, self.events.partitions_of(new_visits))
        self.work_list.append(
            batch_id, matches.unionByName(self._pick(old_visits, new_events))
        )

    def _pick(self, visits: DataFrame, events: DataFrame) -> DataFrame:
        in_lookback_window = micros_between(
            "encounter_ingest_ts", "registry_ts"
        ).between(1, self.reach)
        return skew_join(
            visits, events, [NPI, "period"], where=in_lookback_window
        ).select(
            NPI,
            "registry_ts",
            "encounter_ingest_ts",
            "internal_patient_id",
            "encounter_ts",
            SITE,
        )


def stream_late_registration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a case for each provider with encounters ingested before their registration."""
    feeds = Inputs(spark, data_dir).feeds()
    return replay(
        RegistrationCases(spark, job_folder(spark, out_dir)),
        *[feed.select("from_registry", "npi", "ingest_ts") for feed in feeds],
    )


def stream_recheck_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return recent encounters to re-master because a registry record arrived after them."""
    feeds = Inputs(spark, data_dir).feeds()
    return replay(
        RecheckList(spark, job_folder(spark, out_dir)),
        *[feed.drop("provider_name", "specialty", "site_name") for feed in feeds],
    )
