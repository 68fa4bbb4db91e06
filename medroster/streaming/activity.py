"""Streaming aggregation of daily encounter activity per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from medroster.functions.address import ADDRESS_FIELDS, site_id_of
from medroster.functions.aggregates import total
from medroster.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
    utc_month,
)
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import NPI, SITE
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder, temporary_table
from medroster.sources.tables import KeyedTable, UpsertTable
from medroster.streaming.job import StreamJob
from medroster.streaming.replay import replay

LATE_AFTER_HOURS = 168


class SiteDailyCounts(StreamJob):
    """Counts encounters and distinct providers per site and day, with late events counted apart.

    Lateness is the lag between a row's event time and ingestion time. No watermark is used, as it
    would drop late rows uncounted, and one future-dated row would advance it past all the others.
    """

    DAY = (SITE, "encounter_date", "encounter_month")

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = LATE_AFTER_HOURS
    ):
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        self.days = UpsertTable(
            spark, f"{folder}/site_days", self.DAY, "encounter_month"
        )
        self.rosters = KeyedTable(
            spark, f"{folder}/rosters", [*self.DAY, NPI], "encounter_month"
        )

    def writer(self, encounters_df: DataFrame) -> DataStreamWriter:
        lag_micros = micros_between("encounter_ts", "ingest_ts")
        is_late = lag_micros > self.late_after_hours * MICROS_PER_HOUR
        events_df = encounters_df.filter(isnotnull("encounter_ts")).select(
            site_id_of().alias(SITE),
            utc_date("encounter_ts").alias("encounter_date"),
            utc_month("encounter_ts").alias("encounter_month"),
            when(~is_late & is_valid_npi(), col("npi")).alias(NPI),
            is_late.alias("is_late"),
        )
        return events_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.days.read().drop("encounter_month")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        provider_counts_df = batch_df.groupBy(*self.DAY, NPI).agg(
            count_if(~col("is_late")).alias("encounter_count"),
            count_if("is_late").alias("late_count"),
        )
        with temporary_table(provider_counts_df) as counts_df:
            self.rosters.insert_unseen(
                batch_id, counts_df.select(*self.DAY, NPI).dropna(subset=NPI)
            )
            # Count a provider only in the batch that first adds them to the site's daily roster.
            new_providers_df = self.rosters.batch(batch_id).withColumn(
                "provider_count", lit(1)
            )
            self.days.merge(
                batch_id,
                counts_df.unionByName(new_providers_df, allowMissingColumns=True),
                [
                    total(c).alias(c)
                    for c in ("encounter_count", "provider_count", "late_count")
                ],
            )


def stream_site_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay encounters as a stream and return encounter and provider counts per site and day."""
    encounters_df = Inputs(spark, data_dir).encounters()
    return replay(
        SiteDailyCounts(spark, job_folder(spark, out_dir)),
        encounters_df.select("npi", *ADDRESS_FIELDS, "encounter_ts", "ingest_ts"),
    )
