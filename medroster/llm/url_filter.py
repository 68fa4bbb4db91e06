"""Match URLs against allowlists and blocklists of any size using equi-joins on hashes."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from medroster.functions.aggregates import first_by
from medroster.llm.rows import (
    salted_lookup_join,
    sha256,
    store,
    store_with_metrics,
    sanitize_text,
)
from medroster.operators.joins import skew_join

PREFIX_BYTES = 4

# Bounds the number of distinct label counts and path lengths, which become query plan literals.
MAX_RULE_CHARS = 4_096

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to rows with a `url`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path follows it, up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` (`allow` or `block`). A rule matches URLs on its host
    or any subdomain whose path starts with the rule's path; a null path matches every path. The
    longest rule takes precedence, with ties broken by `block` first and then alphabetically. If no
    rule matches, `rule` is null and the verdict is `default`. Duplicate rules and rules without a
    host or a valid verdict are ignored.

    Each distinct address is expanded into the cross product of its host suffixes and path
    prefixes, limited to the lengths that occur in the rules. These are semi-joined to the rules'
    short hash prefixes, which can still be broadcast when the rules themselves are far too large.
    Only the resulting candidates are verified against the full digest.
    """
    rule_index, metrics = _index_rules(rules)
    host = _lower_ascii(regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.withColumns({"host": host, "path": path})

    path_lengths = sorted(metrics["path_lengths"]) or [0]
    label_counts = sorted(metrics["label_counts"]) or [1]
    address = struct("host", substring("path", 1, path_lengths[-1]).alias("path"))
    addresses = store(parsed.select(address.alias("address")).distinct())
    expanded = addresses.withColumn(
        "rule", explode(_lookup_expressions(label_counts, path_lengths))
    )
    hashed = _with_hashes(expanded).drop("rule")

    candidates = skew_join(
        hashed, store(rule_index.select("prefix").distinct()), "prefix", "left_semi"
    )
    matches = skew_join(candidates, rule_index, ["prefix", "digest"])
    precedence = first_by(-length("rule"), col("verdict") != "block", "rule", "verdict")
    best_matches = matches.groupBy("address").agg(precedence.alias("winner"))
    joined = salted_lookup_join(
        parsed, address, best_matches.select("address", "winner.rule", "winner.verdict")
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _index_rules(rules: DataFrame) -> tuple[DataFrame, dict]:
    """Hash and materialize the valid rules, and collect their label counts and path lengths."""
    valid_rules = (
        rules.select(
            _lower_ascii(sanitize_text("host")),
            sanitize_text("path"),
            sanitize_text("verdict"),
        )
        .toDF("host", "path", "verdict")
        .filter(col("host").rlike("^[^/]+$") & col("verdict").isin("allow", "block"))
        .filter((col("path") == "") | col("path").startswith("/"))
        .distinct()
    )
    is_within_limit = length("rule") <= MAX_RULE_CHARS
    rule_index, metrics = store_with_metrics(
        _with_hashes(valid_rules.withColumn("rule", concat("host", "path"))),
        label_counts=collect_set(when(is_within_limit, size(split("host", r"\.")))),
        path_lengths=collect_set(when(is_within_limit, length("path"))),
        too_long=count_if(~is_within_limit),
    )
    if metrics["too_long"]:
        raise ValueError(
            f"{metrics['too_long']} rules are longer than {MAX_RULE_CHARS} characters"
        )
    return rule_index.drop("host", "path"), metrics


def _lookup_expressions(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build an array of every host suffix and path prefix combination for `address`."""
    host = col("address.host")
    path = col("address.path")
    suffixes = transform(
        lit(label_counts),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
    prefixes = array_distinct(transform(lit(path_lengths), lambda n: left(path, n)))
    return flatten(
        transform(
            array_distinct(suffixes),
            lambda suffix: transform(prefixes, lambda prefix: concat(suffix, prefix)),
        )
    )


def _with_hashes(rows: DataFrame) -> DataFrame:
    prefix = conv(F.hex(substring("digest", 1, PREFIX_BYTES)), 16, 10).cast("bigint")
    return rows.withColumn("digest", sha256(col("rule"))).withColumn("prefix", prefix)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
