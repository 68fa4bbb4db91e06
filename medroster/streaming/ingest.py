"""Streaming jobs for bronze ingestion, visit deduplication and data quality monitoring."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from medroster.functions.address import ADDRESS_FIELDS, has_address, site_id_of
from medroster.functions.dates import utc_date, utc_month
from medroster.functions.npi import is_valid_npi
from medroster.mastering.keys import SITE
from medroster.session import run_concurrently
from medroster.sources.feeds import ENCOUNTERS, Feed, flatten_address
from medroster.sources.inputs import Inputs
from medroster.sources.json_lines import (
    select_valid_records,
    parse_and_validate_lines,
    select_rejected_lines,
    require_source_system,
)
from medroster.sources.storage import job_folder
from medroster.sources.tables import AppendTable, KeyedTable, UpsertTable
from medroster.streaming.job import StreamJob, upsert_updates
from medroster.streaming.replay import replay, replay_lines


class BronzeLoader(StreamJob):
    """Appends a feed's valid lines to its bronze table and invalid lines to its quarantine table.

    `ingest_ts` is set to the micro-batch's processing time. As in the batch load, `FeedError` is
    raised if there are valid lines but none so far has a `source_system`.
    """

    def __init__(self, spark: SparkSession, job_dir: str, feed: Feed):
        super().__init__(spark, job_dir)
        self.feed = feed
        self.bronze = AppendTable(spark, f"{job_dir}/{feed.bronze_table}")
        self.quarantine = AppendTable(spark, f"{job_dir}/quarantine_{feed.name}")

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self.store)

    def result(self) -> DataFrame:
        if self.bronze.exists():
            return self.bronze.read()
        return self.spark.createDataFrame([], self.feed.schema)

    def store(self, lines: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of raw lines. Idempotent."""
        parsed_lines = parse_and_validate_lines(lines, self.feed).persist()
        try:
            records = select_valid_records(parsed_lines)
            if not self.bronze.exists() or self.bronze.read().isEmpty():
                valid_count, with_source_count = records.agg(
                    count("*"), count("source_system")
                ).first()
                require_source_system(self.feed, valid_count, with_source_count)
            records = records.withColumn("ingest_ts", lit(datetime.now(timezone.utc)))
            append_tasks = [
                partial(self.bronze.append, batch_id, records),
                partial(
                    self.quarantine.append,
                    batch_id,
                    select_rejected_lines(parsed_lines, self.feed),
                ),
            ]
            run_concurrently(self.spark, append_tasks)
        finally:
            parsed_lines.unpersist()


class VisitDeduplicator(StreamJob):
    """Deduplicates visits, however late a visit or duplicate arrives. Requires ingestion order.

    A duplicate can arrive at any time, so no watermark could safely evict a visit from the state
    store. Each micro-batch is deduplicated against the target table instead, reading only the
    month partitions it touches.
    """

    VISIT = ("internal_patient_id", "treating_provider_npi", SITE, "encounter_ts")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.visits = KeyedTable(
            spark,
            f"{job_dir}/visits",
            [*self.VISIT, "encounter_month"],
            "encounter_month",
        )

    def writer(self, encounters: DataFrame) -> DataStreamWriter:
        visit_records = encounters.select(
            "patient_id",
            "npi",
            site_id_of(),
            "encounter_ts",
            utc_month("encounter_ts"),
            "ingest_ts",
        )
        return visit_records.toDF(
            *self.visits.keys, "ingest_ts"
        ).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.visits.read().drop("encounter_month")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        visits = batch_df.groupBy(*self.visits.keys).agg(
            F.min("ingest_ts").alias("first_ingest_ts")
        )
        self.visits.insert_unseen(batch_id, visits)


class QualityMonitor(StreamJob):
    """Counts data quality issues per ingest date; alerts if over 10% of rows lack a valid NPI."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.report = UpsertTable(spark, f"{job_dir}/quality_report", ["ingest_date"])

    def writer(self, encounters: DataFrame) -> DataStreamWriter:
        has_invalid_ts = isnull("encounter_ts") | (
            col("encounter_ts") > col("ingest_ts")
        )
        daily_metrics = encounters.groupBy(
            utc_date("ingest_ts").alias("ingest_date")
        ).agg(
            count("*").alias("row_count"),
            count_if(isnull("npi")).alias("null_npi_count"),
            count_if(isnotnull("npi") & ~is_valid_npi()).alias("invalid_npi_count"),
            count_if(~has_address()).alias("no_address_count"),
            count_if(has_invalid_ts).alias("bad_time_count"),
        )
        bad_npi_count = col("null_npi_count") + col("invalid_npi_count")
        return upsert_updates(
            daily_metrics.withColumn("is_alert", bad_npi_count * 10 > col("row_count")),
            self.report,
        )

    def result(self) -> DataFrame:
        return self.report.read()


def stream_ingest_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream encounter files into bronze and return the table with the address flattened."""
    job = BronzeLoader(spark, job_folder(spark, out_dir), ENCOUNTERS)
    return flatten_address(
        replay_lines(job, Inputs(spark, data_dir).lines(ENCOUNTERS)), ENCOUNTERS
    )


def stream_dedup_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the encounter stream, since the patient system resends some visits."""
    encounters = Inputs(spark, data_dir).encounters()
    return replay(
        VisitDeduplicator(spark, job_folder(spark, out_dir)),
        encounters.select(
            "patient_id", "npi", *ADDRESS_FIELDS, "encounter_ts", "ingest_ts"
        ),
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the encounter feed and return its data quality metrics per ingest date."""
    encounters = Inputs(spark, data_dir).encounters()
    return replay(
        QualityMonitor(spark, job_folder(spark, out_dir)),
        encounters.select("npi", *ADDRESS_FIELDS, "encounter_ts", "ingest_ts"),
    )
