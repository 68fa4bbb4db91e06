"""Provider name normalization for matching, from strict to lenient."""

from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    instr,
    substr,
    substring_index,
    trim,
    when,
)

from medroster.functions.text import empty_to_null, find_all, trim_upper, words

# Titles and credentials removed during name normalization.
TITLES = ("DR", "MD", "DO", "NP", "PHD")


@cache
def name_key_of(name: str = "provider_name") -> Column:
    """Map 'LAST, FIRST' and 'First Last' to the same trimmed, uppercase key, 'FIRST LAST'.

    Parts are swapped around the first comma only. Titles, accents and inner spaces are preserved.
    A blank name returns null.
    """
    comma_pos = instr(name, ",")
    swapped = concat_ws(
        " ", trim(substr(name, comma_pos + 1)), trim(substring_index(name, ",", 1))
    )
    return empty_to_null(trim_upper(when(comma_pos > 0, swapped).otherwise(col(name))))


def normalize_name_key(name_key: Column | str) -> Column:
    """Remove titles, periods, commas and repeated spaces. Return null if the result is empty."""
    return empty_to_null(
        array_join(_remove_titles(find_all(name_key, "[^ \t.,]+")), " ")
    )


@cache
def name_words(name: str) -> Column:
    """Tokenize a name, given name first, removing titles, accents and punctuation."""
    return _remove_titles(words(name_key_of(name)))


def _remove_titles(tokens: Column) -> Column:
    return reduce(array_remove, TITLES, tokens)
