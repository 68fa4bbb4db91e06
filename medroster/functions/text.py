"""Text cleaning shared by names and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    when,
)

# Characters treated as whitespace in an address: tab through carriage return, the four ASCII
# separators, the space, and Unicode's next-line, no-break, typographic and ideographic spaces.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    *(0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))
# The same set as a regex character class. An explicit list would be tested one character at a time.
WHITESPACE_CLASS = r"\x1c-\x1f\p{IsWhite_Space}"

# Uppercase accented Latin letters and their ASCII equivalents, aligned by position.
ACCENTED_LETTERS = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
PLAIN_LETTERS = "AAAAAACEEEEIIIINOOOOOOUUUUY"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; Spark's `trim` removes only ASCII spaces.

    Trimming by a character set is slow, so it is skipped in the common case where the string
    starts and ends with a visible ASCII character.
    """
    has_visible_ends = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(has_visible_ends, text).otherwise(btrim(text, lit(WHITESPACE)))


def trim_upper(text: Column | str) -> Column:
    """Trim ASCII spaces and convert to uppercase, preserving nulls."""
    return F.upper(trim(text))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into uppercase alphanumeric tokens. Null yields an empty array.

    Apostrophes and accents (precomposed or combining) are removed.
    """
    upper = F.upper(coalesce(text, lit("")))
    is_ascii = length(upper) == octet_length(upper)
    unaccented = translate(
        regexp_replace(upper, r"[\p{M}’]", ""), ACCENTED_LETTERS, PLAIN_LETTERS
    )
    normalized = when(is_ascii, upper).otherwise(unaccented)
    return find_all(replace(normalized, lit("'")), r"[\p{L}\p{N}]+")


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all regex matches. Prefer this to `split`, which compiles its pattern for each row."""
    return regexp_extract_all(text, lit(pattern), 0)
