"""End-to-end streaming pipeline: JSON-lines files to bronze tables to the flat gold view."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from medroster.mastering.gold import VIEW_COLUMNS
from medroster.session import run_concurrently, create_small_df
from medroster.sources.feeds import FEEDS, conform_both_feeds
from medroster.sources.inputs import Inputs
from medroster.sources.storage import job_folder
from medroster.streaming.ingest import BronzeLoader
from medroster.streaming.job import StreamJob
from medroster.streaming.mastering import BUCKETS, LiveView
from medroster.streaming.replay import replay_lines


class LiveBuild(StreamJob):
    """Incrementally maintains the view to match a full build, reading each file only once.

    Each micro-batch is committed to bronze first, and the view is then updated from the committed
    rows, so every row in the view can be traced back to bronze.
    """

    def __init__(self, spark: SparkSession, job_dir: str, buckets: int = BUCKETS):
        super().__init__(spark, job_dir)
        self.loaders = [BronzeLoader(spark, job_dir, feed) for feed in FEEDS]
        self.mastering = LiveView(spark, job_dir, buckets)

    def writer(
        self, registry_lines: DataFrame, encounter_lines: DataFrame
    ) -> DataStreamWriter:
        tagged_streams = [
            lines.withColumn("feed", lit(feed.name))
            for feed, lines in zip(FEEDS, (registry_lines, encounter_lines))
        ]
        return DataFrame.unionByName(*tagged_streams).writeStream.foreachBatch(
            self.store
        )

    def store(self, lines: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of raw lines from both feeds. Idempotent."""
        load_tasks = [
            partial(
                loader.store, lines.filter(col("feed") == loader.feed.name), batch_id
            )
            for loader in self.loaders
        ]
        run_concurrently(self.spark, load_tasks)
        bronze_batches = [loader.bronze.batch(batch_id) for loader in self.loaders]
        self.mastering.store(conform_both_feeds(*bronze_batches), batch_id)

    def result(self) -> DataFrame:
        if self.mastering.view.exists():
            return self.mastering.result()
        return create_small_df(
            self.spark, [], ", ".join(f"{name} string" for name in VIEW_COLUMNS)
        )


def stream_full_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream both feeds' JSON-lines files through the pipeline and return the flat view."""
    inputs = Inputs(spark, data_dir)
    job = LiveBuild(spark, job_folder(spark, out_dir))
    return replay_lines(job, *map(inputs.lines, FEEDS))
