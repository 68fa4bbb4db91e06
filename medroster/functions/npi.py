"""National Provider Identifier (NPI) validation. An NPI has ten digits, ending in a check digit."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, isnotnull, lit, regexp_replace, rlike, substring

# Contribution of the implicit NPI issuer prefix, 80840, to the Luhn sum.
LUHN_PREFIX_SUM = 24
# Digit sum of 2 * d for each digit d from 0 to 9.
LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


@cache
def is_valid_npi(npi: str = "npi") -> Column:
    """Check that the NPI consists of exactly ten ASCII digits. Return false for null."""
    return isnotnull(npi) & rlike(npi, lit(r"\A[0-9]{10}\z"))


@cache
def has_valid_check_digit(npi: str = "npi") -> Column:
    """Check the NPI's format and Luhn checksum, which detects any single-digit error."""
    doubled = lit(LUHN_DOUBLED_DIGITS)
    digits = [
        F.ascii(substring(npi, position, 1)) - ord("0") for position in range(1, 11)
    ]
    luhn_terms = [get(doubled, digit) for digit in digits[0::2]] + digits[1::2]
    return is_valid_npi(npi) & (sum(luhn_terms, lit(LUHN_PREFIX_SUM)) % 10 == 0)


def npi_digits(npi: Column | str = "npi") -> Column:
    """Extract the ASCII digits from a raw NPI, dropping padding, dashes and labels."""
    return regexp_replace(npi, "[^0-9]", "")
