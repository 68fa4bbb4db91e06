"""Document quality rules with adaptive thresholds per language and source.

Signal distributions differ between groups: German words are long, and a programming forum is full
of symbols. Each signal therefore gets a quantile sketch per language and source, and a document is
rejected only if it lies far outside the quartiles of its own group.
"""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from medroster.llm.quantiles import quantiles, sketch
from medroster.llm.rows import (
    salted_lookup_join,
    store,
    sanitize_text,
    unique_column_name,
)
from medroster.operators.joins import null_safe_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Reject a document that is more than this many interquartile ranges outside its group's quartiles.
IQR_MULTIPLIER = 6.0

# Smaller groups fall back to language thresholds, and smaller languages to corpus thresholds.
MIN_GROUP_DOCUMENTS = 100

SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))


class TextCounts(NamedTuple):
    """Per-text counts used to compute quality signals. Words are delimited by ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_capitals: int
    n_punctuation: int


class QualitySignal(NamedTuple):
    """A ratio of two counts.

    `least_spread` is a lower bound on the interquartile range. Without it, a single symbol would
    make a document an outlier in a group where most documents have none.
    """

    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.35, two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.02),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.08),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.07),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.04),
    "punctuation": QualitySignal("n_punctuation", "word_chars", 0.02),
}


def apply_quality_rules(docs: DataFrame, fence: float = IQR_MULTIPLIER) -> DataFrame:
    """Add `TextCounts` columns and the results of `evaluate_rules`. Requires `lang`, `source`."""
    return evaluate_rules(with_counts(docs), fence=fence)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add `TextCounts` columns for each untruncated text; all are 0 for a null or empty text.

    `word_chars` counts code points. Blank lines are ignored, and `n_dup_lines` counts lines equal
    to an earlier one. `n_repeat_words` counts words in any trigram that occurs more than once.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in TextCounts._fields))
    def compute_counts(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_compute_text_counts(text.as_py()) for text in texts], np.int64
        )
        columns = counts.reshape(len(texts), len(TextCounts._fields)).T
        return pa.StructArray.from_arrays(list(columns), TextCounts._fields)

    counts_col = unique_column_name(docs, "_counts")
    counts_df = docs.withColumn(
        counts_col, compute_counts(sanitize_text().cast("binary"))
    )
    return counts_df.withColumns(
        {name: col(counts_col)[name] for name in TextCounts._fields}
    ).drop(counts_col)


def evaluate_rules(
    counts_df: DataFrame,
    sketches: DataFrame | None = None,
    fence: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add `base_failed`, `failed_rules` and `kept` to rows with `lang`, `source` and `TextCounts`.

    The base rules reject documents that are short, empty or mostly repeated words. `failed_rules`
    lists the signals outside their inclusive thresholds. A document is kept if it passes both
    checks. Thresholds come from `sketches`, which by default are built from the input rows,
    duplicates included. A null language or source is treated as a regular group key, and groups
    missing from the sketches are checked against the base rules only.
    """
    if sketches is None:
        counts_df = store(counts_df)
        sketches = build_signal_sketches(counts_df)
    bounds = map_from_entries(collect_list(struct("signal", struct("low", "high"))))
    group_key = struct(col("lang").alias("lang"), col("source").alias("source"))
    bounds_col = unique_column_name(counts_df, "_bounds")
    group_bounds = (
        compute_thresholds(sketches, fence)
        .groupBy(group_key.alias("group"))
        .agg(bounds.alias(bounds_col))
    )

    failed_rules = [
        when(
            ~_signal_ratio(signal).between(
                col(bounds_col)[name].low, col(bounds_col)[name].high
            ),
            name,
        )
        for name, signal in SIGNALS.items()
    ]
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return (
        salted_lookup_join(counts_df, group_key, store(group_bounds))
        .withColumns(
            {
                "base_failed": base_failed,
                "failed_rules": array_compact(array(failed_rules)),
            }
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(bounds_col)
    )


def build_signal_sketches(counts_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `signal` over all non-blank documents.

    Sketches from multiple loads can be stored and merged with a plain union.
    """
    values = [
        struct(lit(name), _signal_ratio(signal)) for name, signal in SIGNALS.items()
    ]
    signals_df = counts_df.select(
        "lang", "source", inline(array(values)).alias("signal", "value")
    )
    return sketch(signals_df, ["lang", "source", "signal"], "value")


def compute_thresholds(
    sketches: DataFrame,
    fence: float = IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute the `low` and `high` thresholds per `lang`, `source` and `signal`."""
    sketches = store(sketches)
    levels = {
        "of_group": ["signal", "lang", "source"],
        "of_language": ["signal", "lang"],
        "of_corpus": ["signal"],
    }
    quartiles = None
    for level, keys in levels.items():
        is_reliable = (col("count") >= min_documents) | lit(level == "of_corpus")
        level_quartiles = quantiles(sketches, keys, {"q1": 0.25, "q3": 0.75}).select(
            *keys, when(is_reliable, struct("q1", "q3")).alias(level)
        )
        quartiles = (
            level_quartiles
            if quartiles is None
            else null_safe_join(quartiles, level_quartiles, keys, "left")
        )

    q1 = coalesce(*levels).q1
    q3 = coalesce(*levels).q3
    min_iqr = map_from_arrays(
        lit([*SIGNALS]), lit([s.least_spread for s in SIGNALS.values()])
    )
    margin = fence * greatest(q3 - q1, min_iqr[col("signal")])
    two_sided = col("signal").isin([name for name, s in SIGNALS.items() if s.two_sided])
    low = when(two_sided, q1 - margin).otherwise(0.0)
    return quartiles.select(
        "lang", "source", "signal", low.alias("low"), (q3 + margin).alias("high")
    )


def _signal_ratio(signal: QualitySignal) -> Column:
    return try_divide(signal.part, signal.whole)


def _compute_text_counts(text: bytes) -> TextCounts:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextCounts(
        n_words=len(words),
        word_chars=len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_capitals=len(text) - len(text.translate(None, _CAPITALS)),
        n_punctuation=len(text) - len(text.translate(None, _PUNCTUATION)),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )
