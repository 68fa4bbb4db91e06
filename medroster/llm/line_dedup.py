"""Deduplicate runs of lines across the corpus using winnowing (Schleimer et al., 2003).

A run is a span of consecutive lines with at least `min_lines` lines or at least `min_words`
words. Every step is a native Spark expression.

1. The shortest run starting at each line is a window, and its minimum line hash is a fingerprint.
   Two copies of a run contain a full window, so they are guaranteed to select the same line.
2. Positions are joined on fingerprint, and unmatched positions are dropped.
3. Each match is extended in both directions, up to the span covered by the next fingerprint.
   Positions are grouped by the resulting run instead of being compared pairwise, so a line shared
   by a third of the corpus costs no more per occurrence than any other.
4. The first occurrence in each group is kept, and later ones are removed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from medroster.llm.rows import (
    salted_lookup_join,
    count_words,
    document_key,
    store,
    sanitize_text,
)
from medroster.operators.joins import skew_join
from medroster.sources.storage import release

MIN_LINES = 3
MIN_WORDS = 50


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove from `text` every run that has an earlier occurrence, and add `removed_lines`.

    Occurrences are ordered by document and then by position, so the first copy of a line is always
    kept. Lines are split on line feeds, compared exactly and numbered from 0. Blank lines are
    ignored when comparing, and are kept or removed along with the preceding line.

    Every row is returned. A text with no duplicates, including null, is unchanged, and a fully
    duplicated text becomes empty. Rows with the same id and text count as a single document.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run has at least one line and one word")

    def is_run(lines: Column) -> Column:
        word_count = aggregate(lines, lit(0), lambda acc, line: acc + line.words)
        return (size(lines) >= min_lines) | (word_count >= min_words)

    hashed_docs = store(_hash_lines(docs))
    matches = _find_shared_positions(_winnow(hashed_docs, min_lines, is_run))
    runs = store(
        _expand_matches_to_runs(
            hashed_docs.join(matches, "document"), min_lines, is_run
        )
    )
    duplicate_lines = store(_find_duplicate_lines(runs))
    release(hashed_docs, runs)

    def rebuild_text(lines: Column) -> Column:
        retained_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(
            transform(retained_line_numbers, lambda line_number: lines[line_number]),
            "\n",
        )

    deduplicated_text = _evaluate_once(split(sanitize_text(), "\n"), rebuild_text)
    # The duplicate lines table grows with the corpus, so it must not be broadcast.
    return salted_lookup_join(
        docs, document_key(), duplicate_lines.hint("merge")
    ).withColumns(
        {
            "text": when(isnull("removed_lines"), col("text")).otherwise(
                deduplicated_text
            ),
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
        }
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Hash each distinct document's non-blank lines. A second hash guards against collisions."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            xxhash64(line).alias("hash"),
            xxhash64(lit(1), line).alias("check"),
            count_words(line).alias("words"),
            line_number.alias("number"),
        )

    hashed_docs = docs.select(
        document_key().alias("document"),
        transform(split(sanitize_text(), "\n"), build_line_struct).alias("lines"),
    )
    return hashed_docs.dropDuplicates(["document"]).select(
        "document",
        size("lines").alias("line_count"),
        F.filter("lines", lambda line: line.words > 0).alias("lines"),
    )


def _winnow(
    hashed_docs: DataFrame, min_lines: int, is_run: Callable[[Column], Column]
) -> DataFrame:
    """Return each window's minimum hash as `fingerprint`, with its first `position` on a tie."""

    def find_min_hash_position(_: Column, start: Column) -> Column:
        spans = [
            F.slice("lines", start + 1, length) for length in range(1, min_lines + 1)
        ]
        window = coalesce(*[when(is_run(span), span) for span in spans])
        indexed_hashes = transform(
            window, lambda line, i: struct(line.hash, i.alias("offset"))
        )
        return start + array_min(indexed_hashes).offset

    positions = array_distinct(
        array_compact(transform("lines", find_min_hash_position))
    )
    fingerprints = transform(positions, lambda pos: struct(get("lines", pos).hash, pos))
    return hashed_docs.select(
        "document", inline(fingerprints).alias("fingerprint", "position")
    )


def _find_shared_positions(fingerprints: DataFrame) -> DataFrame:
    """Collect, per document, the `positions` whose fingerprint was selected more than once."""
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    matches = skew_join(fingerprints, shared_fingerprints, "fingerprint", "left_semi")
    return matches.groupBy("document").agg(collect_list("position").alias("positions"))


def _expand_matches_to_runs(
    matches: DataFrame, min_lines: int, is_run: Callable[[Column], Column]
) -> DataFrame:
    """Return all runs of up to `min_lines` lines around a match; longer runs are chains of them."""

    def build_spans(length: int) -> Column:
        starts = flatten(
            transform("positions", lambda pos: sequence(pos - length + 1, pos))
        )
        return transform(
            array_distinct(starts),
            lambda start: struct(start.alias("start"), (start + length).alias("end")),
        )

    def slice_lines(span: Column) -> Column:
        return F.slice("lines", span.start + 1, span.end - span.start)

    def build_run_struct(span: Column) -> Column:
        lines = slice_lines(span)
        next_line_number = get("lines", span.end).number
        return struct(
            xxhash64(lines.hash).alias("hash"),
            xxhash64(lines.check).alias("check"),
            get("lines", span.start).number.alias("first"),
            (coalesce(next_line_number, "line_count") - 1).alias("last"),
        )

    spans = concat(*[build_spans(length) for length in range(1, min_lines + 1)])
    in_bounds_spans = F.filter(
        spans, lambda span: (span.start >= 0) & (span.end <= size("lines"))
    )
    runs = F.filter(in_bounds_spans, lambda span: is_run(slice_lines(span)))
    return matches.select("document", inline(transform(runs, build_run_struct)))


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return sorted `removed_lines` per document, covering all but each run's first occurrence."""
    location = struct("document", "first")
    first_occurrences = (
        runs.groupBy("hash", "check")
        .agg(F.min(location).alias("origin"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicate_runs = skew_join(
        runs, first_occurrences, ["hash", "check"], where=location > col("origin")
    )
    line_numbers = array_distinct(flatten(collect_list(sequence("first", "last"))))
    return duplicate_runs.groupBy("document").agg(
        sort_array(line_numbers).alias("removed_lines")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda in `func` reads it often."""
    return transform(array(value), func)[0]
