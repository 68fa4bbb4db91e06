"""Test WARC round trips and check that reads match a sequential parser regardless of input splits.

All pages and records are synthetic test data, including the spoofed and corrupt ones.
"""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter

import pytest

from medroster.llm.queries import archived_pages
from medroster.llm.record_chains import reachable_from_start
from medroster.llm.warc import (
    CorruptArchiveError,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm import corpus

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_DATE = "2025-01-01T00:00:00Z"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(block, length=None):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n"
    return header % (len(block) if length is None else length) + block + b"\r\n\r\n"


def parse_warc_sequentially(data):
    offset = 0
    while offset < len(data):
        start = data.index(b"\r\n\r\n", offset) + 4
        end = start + int(
            re.search(rb"(?i)\r\ncontent-length: (\d+)", data[offset:start])[1]
        )
        assert (
            data.startswith(b"WARC/1.", offset) and data[end : end + 4] == b"\r\n\r\n"
        )
        yield offset, data[start:end]
        offset = end + 4


def test_edge_case_pages_round_trip(cluster, tmp_path):
    nested_warc = (record(b"inner") * 2).decode()
    rows = [
        (i, f"http://a.org/{i}", text)
        for i, text in enumerate([*corpus.EDGE_CASE_TEXTS, nested_warc])
    ]
    rows += [
        (20, None, "same"),
        (22, "http://a\r\n\r\nWARC/1.1\r\n", "same"),
        (None, "u", "same"),
    ]
    rows += [
        (21, "u", "same"),
        (21, "u", "same"),
        (30, "u", nested_warc),
        (31, "u", "ü" * 10**6),
    ]
    pages = corpus.with_colliding_columns(corpus.documents(cluster, rows, PAGE_SCHEMA))
    write_archives(pages, str(tmp_path / "warc"), WARC_DATE)
    files = (tmp_path / "warc").glob("part-*")
    assert sum(
        len(list(parse_warc_sequentially(file.read_bytes()))) for file in files
    ) == len(rows)

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            i
            for i, _, other_html in rows
            if (other_html or "") == (html or "") and i is not None
        )
        record_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected[(page_id, payload, len(payload), digest(payload), *record_fields)] += 1
    actual = resolve_revisits(read_archives(cluster, str(tmp_path / "warc"))).collect()
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert corpus.to_multiset(actual, *columns) == expected
    assert {row.page_id: row.url for row in actual}[
        22
    ] == "http://a%0D%0A%0D%0AWARC/1.1%0D%0A"
    assert all(
        f"WARC-Payload-Digest: sha1:{row.payload_digest}" in row.header
        for row in actual
    )


def test_small_payloads_can_be_kept_as_responses(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    write_archives(
        corpus.documents(spark, rows, PAGE_SCHEMA), str(tmp_path / "warc"), WARC_DATE, 4
    )
    revisits_df = read_archives(spark, str(tmp_path / "warc")).filter(
        "record_type = 'revisit'"
    )
    assert revisits_df.select("page_id", "payload_bytes").collect() == [(3, 0)]


@pytest.mark.parametrize(("split_bytes", "region_bytes"), [(211, 100), (10**6, 10**6)])
def test_ignores_magic_bytes_inside_payloads(
    cluster, tmp_path, split_bytes, region_bytes
):
    cluster.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    rng = random.Random(14)
    blocks = [b"", b"\xff\xfe\x00\xe2", b"\r\n\r\n", b"\nWARC/1.\nWARC/1.WARC/1.1\r\n"]
    # The first spoofed header points to the next real record; the last points far past EOF.
    blocks += [
        record(b"forged")[:-4],
        record(record(b"\x80") * 2),
        b"x\n" + record(b"", 10**14),
    ]
    files = {
        name: b"".join(map(record, rng.choices(blocks, k=40)))
        for name in ("a", "b", "c.gz")
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    actual = read_archives(cluster, str(tmp_path), region_bytes=region_bytes).collect()
    expected = [
        (name, *entry)
        for name, data in files.items()
        for entry in parse_warc_sequentially(data)
    ]
    assert (
        sorted((r.file.rpartition("/")[2], r.offset, r.payload) for r in actual)
        == expected
    )


def test_corruption_raises_in_strict_mode_and_otherwise_skips_rest_of_file(
    spark, tmp_path
):
    (tmp_path / "cut").write_bytes(record(b"one") + record(b"lost")[:-6])
    (tmp_path / "lying").write_bytes(
        record(b"two") + record(b"wrong", 2) + record(b"after")
    )
    (tmp_path / "other").write_bytes(b"no archive\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    with pytest.raises(CorruptArchiveError, match="cut.*lying.*other"):
        read_archives(spark, str(tmp_path))
    actual = read_archives(spark, str(tmp_path), strict=False).collect()
    assert sorted(row.payload for row in actual) == [b"one", b"two"]


def test_pointer_jumping_matches_sequential_traversal(spark):
    rng, successors, expected = random.Random(15), {}, []
    for file in "ab":
        successors |= {
            (file, offset): offset + rng.randint(1, 25) for offset in range(1_000)
        }
        offset = 0
        while (file, offset) in successors:
            expected.append((file, offset, offset := successors[file, offset]))
    rows = [(*location, successor) for location, successor in successors.items()] + [
        ("headless", 5, 9)
    ]
    candidates = corpus.documents(
        spark, rows, "file string, offset bigint, successor bigint"
    )
    assert sorted(reachable_from_start(candidates, 60).collect()) == expected


def test_full_table_round_trip(spark, generated_dir):
    pages = corpus.read_table(generated_dir, "pages", "page_id", "html")
    canonical_ids = {html: page_id for page_id, html in sorted(pages)}
    expected = [
        (i, len(html.encode()), digest(html.encode()))
        + (
            ("response", None)
            if canonical_ids[html] == i
            else ("revisit", canonical_ids[html])
        )
        for i, html in sorted(pages)
    ]
    assert sorted(archived_pages(spark, generated_dir).collect()) == expected


def test_empty_table(spark, tmp_path):
    write_archives(
        corpus.documents(spark, [], PAGE_SCHEMA), str(tmp_path / "warc"), WARC_DATE
    )
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "warc"))).collect() == []
    )
