"""Read and write WARC 1.1 web archives on any file system supported by Spark.

WARC has no sync markers: a record starts with a version line, but a payload may also contain one.
The reader processes file splits in parallel and breaks them into segments at every version line.
Each segment whose header declares a length is a candidate record that points to its successor.
Only candidates reachable from offset 0 are actual records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from medroster.llm.record_chains import REGION_BYTES, reachable_from_start
from medroster.llm.rows import (
    salted_lookup_join,
    sha256,
    store,
    store_with_metrics,
    sanitize_text,
)
from medroster.operators.joins import skew_join

MAGIC = "WARC/1."
LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Segment delimiter. Hadoop's line reader requires that its prefix does not recur within it.
_RECORD_DELIMITER = "\n" + MAGIC

# Page size for the range join that looks up the segments of a multi-segment record.
_PAGE_BYTES = 64 * 1024


class CorruptArchiveError(ValueError):
    """Raised when a file's record chain does not reach the end of the file."""


def write_archives(
    pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to the new directory `path`.

    The payload is the UTF-8 encoded HTML (empty if null), and `date` is the ISO 8601 capture time.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisits without a payload. Null ids sort first,
    ties are broken by record id, and duplicate rows produce duplicate records. A null id or URL is
    omitted from the header, and line breaks in URLs are percent-encoded. Each task writes one
    uncompressed file.
    """
    payload = sanitize_text("html").cast("binary")
    url = make_valid_utf8(col("url").cast("string"))
    for character in LINE_END:
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    captures = pages.select(
        col("page_id").cast("bigint"), url.alias("url"), payload.alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    captures = captures.withColumn("record_id", _record_id(date))

    duplicate_payloads = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "record_id")).record_id.alias("original"),
            count("*"),
        )
        .toDF("sha1", "original", "copies")
        .filter(col("copies") > 1)
    )
    joined = salted_lookup_join(captures, col("sha1"), store(duplicate_payloads))
    records = joined.withColumn("original", nullif("original", "record_id")).select(
        _format_record(date)
    )
    records.write.text(path, compression="none", lineSep=BLANK_LINE)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Read the WARC files at `path`, which may be uncompressed or gzipped per file or per record.

    The output columns are `file`, `offset`, `record_type`, `record_id`, `refers_to_record`,
    `page_id`, `url`, `header`, `payload`, `payload_bytes` and `payload_digest` (the base32 SHA-1
    of the payload as read). The payload is the record's block without any HTTP header. Records
    nested in a payload remain part of that payload. A truncated file or an incorrect length raises
    `CorruptArchiveError`; with `strict=False`, the records before the corruption are returned.
    """
    segments = _read_segments(spark, path)
    segment_offsets = _compute_segment_offsets(segments)
    candidates = segment_offsets.filter(col("successor") <= col("file_bytes"))
    segment_starts = segment_offsets.select(
        "file", col("offset").alias("successor"), lit(True).alias("lands")
    )
    ends_at_boundary = isnotnull("lands") | (col("successor") == col("file_bytes"))
    is_multi_segment = col("successor") > col("stretch_end")
    records, metrics = store_with_metrics(
        reachable_from_start(candidates, region_bytes)
        .join(segment_starts, ["file", "successor"], "left")
        .filter(ends_at_boundary),
        cut=count_if(is_multi_segment),
    )
    if strict:
        _validate_record_chains(segment_offsets, records)

    # Parse before joining so that payloads are shuffled only if the caller reads them.
    parsed = _parse_records(
        segments.select("content", _segment_to_record(col("value")).alias("record"))
    )
    single_segment_records = records.filter(~is_multi_segment).select(
        "file", "offset", "content"
    )
    result = skew_join(
        single_segment_records, parsed.dropDuplicates(["content"]), "content"
    ).drop("content")
    if metrics["cut"]:
        result = result.unionByName(
            _parse_records(
                _reassemble_records(
                    records.filter(is_multi_segment), segment_offsets, segments
                )
            )
        )
    return result


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response's payload columns and page id (as `refers_to`).

    Only payload columns present in `records` are looked up. These and `refers_to` are null if the
    response is missing. All other records keep their own values and get a null `refers_to`.
    """
    records = store(records)
    payload_columns = [
        c
        for c in ("payload", "payload_bytes", "payload_digest")
        if c in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    lookup = originals.select(
        "record_id", col("page_id").alias("refers_to"), *payload_columns
    )
    revisits = salted_lookup_join(
        records.filter(is_revisit),
        col("refers_to_record"),
        lookup.dropDuplicates(["record_id"]),
    )
    return originals.withColumn("refers_to", lit(None).cast("bigint")).unionByName(
        revisits
    )


def _record_id(date: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    digest = md5(to_json(struct("page_id", "url", "sha1", lit(date))))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(date: str) -> Column:
    """Serialize a WARC record without its trailing blank line."""

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = [
            concat(lit(f"{name}: "), v.cast("string")) for name, v in fields.items()
        ]
        return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(BLANK_LINE))

    is_revisit = isnotnull("original")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    warc_header = format_header(
        f"{MAGIC}1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(date),
            "WARC-Target-URI": col("url"),
            "WARC-Page-ID": col("page_id"),
            "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": col("original"),
            "Content-Type": lit("application/http;msgtype=response"),
            "Content-Length": octet_length(http_header) + length(body),
        },
    )
    return concat(warc_header, http_header, body.cast("string"))


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to base32, ten digits at a time."""
    groups = [
        lpad(conv(substring(sha1, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)
    ]
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read each delimited segment as `value`, with its `content` hash, `file` and `split`."""
    return spark.read.text(path, lineSep=_RECORD_DELIMITER).select(
        "value",
        sha256(col("value")).alias("content"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
    )


def _segment_to_record(segment: Column) -> Column:
    """Restore a segment's stripped delimiter bytes. A file's first segment still has `MAGIC`."""
    magic = when(segment.startswith(MAGIC), "").otherwise(MAGIC)
    return concat(magic, segment, lit("\n"))


def _compute_segment_offsets(segments: DataFrame) -> DataFrame:
    """Compute and materialize each segment's `offset`, `stretch_end` and `successor`, if any."""
    segment_sizes = store(
        _with_header(
            segments.withColumn("record", _segment_to_record(col("value")))
        ).select(
            "file",
            "split",
            "content",
            monotonically_increasing_id().alias("number"),
            (octet_length("value").cast("bigint") + len(_RECORD_DELIMITER)).alias(
                "span"
            ),
            (col("header_bytes") + col("block_bytes") + len(BLANK_LINE)).alias(
                "record_bytes"
            ),
        )
    )
    file_window = Window.partitionBy("file")
    split_offsets = (
        segment_sizes.groupBy("file", "split")
        .agg(F.sum("span").alias("span"))
        .select(
            "file",
            "split",
            (F.sum("span").over(file_window.orderBy("split")) - col("span")).alias(
                "before"
            ),
            (F.sum("span").over(file_window) - len(_RECORD_DELIMITER)).alias(
                "file_bytes"
            ),
        )
    )
    split_window = Window.partitionBy("file", "split").orderBy("number")
    segment_end = col("before") + F.sum("span").over(split_window) - len(MAGIC)
    offset = greatest(col("stretch_end") - col("span"), lit(0))
    return store(
        segment_sizes.join(split_offsets, ["file", "split"])
        .withColumn("stretch_end", segment_end)
        .withColumns({"offset": offset, "successor": offset + col("record_bytes")})
        .select("file", "file_bytes", "content", "offset", "stretch_end", "successor")
    )


def _validate_record_chains(segment_offsets: DataFrame, records: DataFrame) -> None:
    final_records = records.filter(col("successor") == col("file_bytes"))
    corrupt_files = segment_offsets.filter(col("offset") == 0).join(
        final_records, "file", "left_anti"
    )
    if sample_paths := [
        row.file for row in corrupt_files.select("file").orderBy("file").take(5)
    ]:
        raise CorruptArchiveError(
            f"Records do not lead to the end of {', '.join(sample_paths)}"
        )


def _reassemble_records(
    records: DataFrame, segment_offsets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Reassemble each `record` split by version lines in its payload, per `file` and `offset`."""

    def page_index(offset_column: str) -> Column:
        return expr(f"{offset_column} div {_PAGE_BYTES}")

    pages = explode(sequence(page_index("offset"), page_index("successor"))).alias(
        "page"
    )
    segment_locations = segment_offsets.select(
        "file", page_index("offset").alias("page"), col("offset").alias("at"), "content"
    )
    record_segments = store(
        records.select("file", "offset", "successor", pages)
        .join(segment_locations, ["file", "page"])
        .filter((col("at") >= col("offset")) & (col("at") < col("successor")))
    )
    segment_values = segments.select("content", "value").dropDuplicates(["content"])
    required_values = segment_values.join(
        store(record_segments.select("content").distinct()), "content", "left_semi"
    )
    ordered_values = sort_array(collect_list(struct("at", "value"))).value
    grouped = skew_join(record_segments, required_values, "content").groupBy(
        "file", "offset"
    )
    return grouped.agg(
        _segment_to_record(array_join(ordered_values, _RECORD_DELIMITER)).alias(
            "record"
        )
    )


def _with_header(records: DataFrame) -> DataFrame:
    """Add the `header`, `header_bytes` and declared `block_bytes` of each `record`."""
    raw = records.withColumn("header", substring_index("record", BLANK_LINE, 1))
    return raw.withColumns(
        {
            "header_bytes": octet_length("header").cast("bigint") + len(BLANK_LINE),
            "header": make_valid_utf8("header"),
        }
    ).withColumn(
        "block_bytes",
        _extract_header_field("Content-Length", "[0-9]{1,15}").cast("bigint"),
    )


def _extract_header_field(name: str, value_pattern: str = r"[^\r\n]*") -> Column:
    matches = regexp_extract_all(
        "header", lit(rf"\r\n(?i:{name}):[ \t]*({value_pattern})(?=\r\n|\z)"), 1
    )
    return get(matches, 0)


def _parse_records(records: DataFrame) -> DataFrame:
    """Replace `record` with its parsed fields. False positives yield garbage but do not raise."""
    block = substr(
        col("record").cast("binary"),
        (col("header_bytes") + 1).try_cast("int"),
        col("block_bytes").try_cast("int"),
    )
    http_header = substring_index(col("block").cast("string"), BLANK_LINE, 1)
    http_header_bytes = when(
        lower(_extract_header_field("Content-Type")).startswith("application/http"),
        octet_length(http_header) + len(BLANK_LINE),
    ).otherwise(0)
    return (
        _with_header(records)
        .withColumn("block", block)
        .withColumn("payload", substr("block", http_header_bytes + 1))
        .withColumn("sha1", F.sha1("payload"))
        .select(
            *records.drop("record").columns,
            _extract_header_field("WARC-Type").alias("record_type"),
            _extract_header_field("WARC-Record-ID").alias("record_id"),
            _extract_header_field("WARC-Refers-To").alias("refers_to_record"),
            _extract_header_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
            _extract_header_field("WARC-Target-URI").alias("url"),
            "header",
            "payload",
            length("payload").cast("bigint").alias("payload_bytes"),
            _hex_to_base32(col("sha1")).alias("payload_digest"),
        )
    )
