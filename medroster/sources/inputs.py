"""Readers for the input tables in a data folder, each stored as `<name>.parquet`.

A build's working folder can also be used as a data folder, providing the bronze tables it loaded.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from medroster.functions.address import POSTAL_ABBREVIATIONS
from medroster.session import run_concurrently
from medroster.sources.feeds import (
    ENCOUNTERS,
    FEEDS,
    REGISTRY,
    Feed,
    conform,
    conform_both_feeds,
)
from medroster.sources.storage import exists
from medroster.sources.tables import AppendTable

logger = logging.getLogger(__name__)

MAX_ABBREVIATIONS = 5_000


@dataclass(frozen=True)
class Inputs:
    """Reader for job input tables."""

    spark: SparkSession
    data_dir: str

    def has(self, name: str) -> bool:
        """Return whether the named table exists in the data folder."""
        return exists(self.spark, f"{self.data_dir}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read the named table without transforming it."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def bronze(self, feed: Feed) -> DataFrame:
        """Read a feed's bronze table, limited to committed batches if a stream writes it."""
        bronze_table = AppendTable(self.spark, f"{self.data_dir}/{feed.bronze_table}")
        if self.has(feed.name) or not exists(self.spark, bronze_table.path):
            return self.table(feed.name)
        if bronze_table.exists() or exists(
            self.spark, f"{bronze_table.path}/version=1"
        ):
            return bronze_table.read()
        return self.spark.read.parquet(bronze_table.path)

    def lines(self, feed: Feed) -> DataFrame:
        """Read a feed's unparsed lines: `line_id`, `file_name` and `raw_line`."""
        return self.table(feed.lines_table)

    def registry(self) -> DataFrame:
        """Read the conformed registry records."""
        return conform(self.bronze(REGISTRY), REGISTRY)

    def encounters(self) -> DataFrame:
        """Read the conformed encounter records from the patient system."""
        return conform(self.bronze(ENCOUNTERS), ENCOUNTERS)

    def feeds(self) -> list[DataFrame]:
        """Read the conformed registry and encounter records, returned in that order."""
        return run_concurrently(self.spark, [self.registry, self.encounters])

    def records(self) -> DataFrame:
        """Return the union of the conformed records of both feeds."""
        read_tasks = [partial(self.bronze, feed) for feed in FEEDS]
        return conform_both_feeds(*run_concurrently(self.spark, read_tasks))

    def abbreviations(self) -> dict[str, str]:
        """Return street, direction and unit abbreviations, defaulting to the postal ones.

        The lookup is embedded in the query plan as a literal, so its size is checked first.
        """
        if not self.has("address_abbreviations"):
            logger.warning(
                "%s has no address_abbreviations; using the postal ones", self.data_dir
            )
            return dict(POSTAL_ABBREVIATIONS)
        lookup_df = self.table("address_abbreviations").select("word", "abbreviation")
        rows = lookup_df.take(MAX_ABBREVIATIONS + 1)
        if len(rows) > MAX_ABBREVIATIONS:
            raise ValueError(
                f"address_abbreviations has more than {MAX_ABBREVIATIONS} rows"
            )
        return dict(sorted(rows))
