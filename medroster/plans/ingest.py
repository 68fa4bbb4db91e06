"""Ingest JSON-lines files into bronze and quarantine malformed lines."""

from contextlib import ExitStack, nullcontext
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from medroster.functions.dates import utc_midnight
from medroster.session import run_concurrently
from medroster.sources.feeds import ENCOUNTERS, FEEDS, REGISTRY, Feed, flatten_address
from medroster.sources.inputs import Inputs
from medroster.sources.json_lines import (
    BLANK,
    GOOD,
    select_valid_records,
    parse_and_validate_lines,
    land_lines,
    read_lines,
    select_rejected_lines,
    require_source_system,
)
from medroster.sources.storage import job_folder, overwrite, temporary_table


class LoadResult(NamedTuple):
    """The output tables of a single feed load."""

    bronze: DataFrame
    quarantine: DataFrame
    report: DataFrame


class _ParsedFeed(NamedTuple):
    """A cache entry holding a feed's raw lines, staged valid records and load result."""

    lines: DataFrame
    records: DataFrame
    load: LoadResult

    def stems_from(self, lines: DataFrame) -> bool:
        same_files = set(self.lines.inputFiles()) == set(lines.inputFiles())
        return same_files and self.lines.sameSemantics(lines)


class ParsedFeedCache(ExitStack):
    """Caches parsed lines within a `with` block for reuse by later loads of the same files.

    Input files must not be modified in place while the cache is open.
    """

    def __init__(self):
        super().__init__()
        self.latest: dict[tuple[Feed, str], _ParsedFeed] = {}
        self.callback(self.latest.clear)


def load_feed(
    lines: DataFrame,
    feed: Feed,
    work_dir: str,
    ingest_date: str | None = None,
    bronze_path: str | None = None,
    parsed_feeds: ParsedFeedCache | None = None,
) -> LoadResult:
    """Parse a feed's raw lines and overwrite its bronze table, quarantine and load report.

    Lines are parsed once into a columnar staging table, from which each output reads only what it
    needs. If there are valid lines but none has `source_system`, the files do not belong to this
    feed: `FeedError` is raised and bronze is unchanged. If `ingest_date` is given, `ingest_ts` in
    bronze is set to midnight UTC on that date. `bronze_path` overrides the bronze table's location.

    If `parsed_feeds` has these lines cached from the last load into `work_dir`, parsing is skipped.
    Only bronze is rewritten, since the quarantine and report depend on the lines alone.
    """
    ts_override = {"ingest_ts": lit(utc_midnight(ingest_date))} if ingest_date else {}
    bronze_path = bronze_path or f"{work_dir}/{feed.bronze_table}"
    cached = parsed_feeds and parsed_feeds.latest.get((feed, work_dir))
    if cached and cached.stems_from(lines):
        bronze = overwrite(cached.records.withColumns(ts_override), bronze_path)
        return cached.load._replace(bronze=bronze)

    is_valid = col("verdict") == GOOD
    observation = Observation()
    parsed_lines = parse_and_validate_lines(lines, feed).observe(
        observation,
        count_if(is_valid).alias("good"),
        count_if(is_valid & isnotnull("record.source_system")).alias("labelled"),
    )
    with nullcontext(parsed_feeds) if parsed_feeds else ParsedFeedCache() as cache:
        cache.latest.pop((feed, work_dir), None)
        staged_lines = cache.enter_context(temporary_table(parsed_lines))
        require_source_system(feed, **observation.get)
        records = select_valid_records(staged_lines)
        outputs = {
            bronze_path: records.withColumns(ts_override),
            f"{work_dir}/quarantine_{feed.name}": select_rejected_lines(
                staged_lines, feed
            ),
            f"{work_dir}/load_report_{feed.name}": build_load_report(
                staged_lines, feed
            ),
        }
        writes = [partial(overwrite, df, path) for path, df in outputs.items()]
        result = LoadResult(*run_concurrently(lines.sparkSession, writes))
        cache.latest[feed, work_dir] = _ParsedFeed(lines, records, result)
        return result


def build_load_report(parsed_lines: DataFrame, feed: Feed) -> DataFrame:
    """Return total, valid, blank and quarantined line counts for each input file."""
    status = col("verdict")
    return parsed_lines.groupBy(lit(feed.source).alias("source"), "file_name").agg(
        count("*").alias("line_count"),
        count_if(status == GOOD).alias("good_count"),
        count_if(status == BLANK).alias("blank_count"),
        count_if(~status.isin(GOOD, BLANK)).alias("quarantined_count"),
    )


def land_feed(inputs: Inputs, feed: Feed, folder: str) -> str:
    """Recreate a feed's source files from its table of raw lines and return the landing path."""
    path = f"{folder}/landing/{feed.name}"
    land_lines(inputs.lines(feed), path)
    return path


def ingest_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the registry files into bronze and return the table with its address flattened."""
    result = _land_and_load(
        Inputs(spark, data_dir), REGISTRY, job_folder(spark, out_dir)
    )
    return flatten_address(result.bronze, REGISTRY)


def ingest_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the encounter files into bronze and return the table with its address flattened."""
    result = _land_and_load(
        Inputs(spark, data_dir), ENCOUNTERS, job_folder(spark, out_dir)
    )
    return flatten_address(result.bronze, ENCOUNTERS)


def ingest_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both feeds into bronze and return a combined load report covering every line."""
    inputs = Inputs(spark, data_dir)
    folder = job_folder(spark, out_dir)
    results = run_concurrently(
        spark, [partial(_land_and_load, inputs, feed, folder) for feed in FEEDS]
    )
    return reduce(DataFrame.unionByName, [result.report for result in results])


def ingest_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine each rejected line with its source and reason so the sender can correct it."""
    inputs = Inputs(spark, data_dir)
    rejected = [
        select_rejected_lines(parse_and_validate_lines(inputs.lines(feed), feed), feed)
        for feed in FEEDS
    ]
    return overwrite(
        reduce(DataFrame.unionByName, rejected),
        f"{job_folder(spark, out_dir)}/quarantine",
    )


def parquet_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the bronze encounters to a new location and return the copy with its address flattened."""
    bronze = Inputs(spark, data_dir).bronze(ENCOUNTERS)
    bronze_copy = overwrite(
        bronze, f"{job_folder(spark, out_dir)}/{ENCOUNTERS.bronze_table}"
    )
    return flatten_address(bronze_copy, ENCOUNTERS)


def _land_and_load(inputs: Inputs, feed: Feed, folder: str) -> LoadResult:
    return load_feed(
        read_lines(inputs.spark, land_feed(inputs, feed, folder)), feed, folder
    )
