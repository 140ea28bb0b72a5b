"""Numeric parsing and shared arithmetic expressions for features."""

from collections.abc import Iterable, Sequence

# The cast validates numeric syntax. This regex rejects the other inputs that it would accept: NaN,
# Infinity, hexadecimal, type suffixes and padding other than spaces.
_NUMBER_CHARACTERS = r"\A[-+., ]*+[0-9][-+.,0-9eE ]*+\z"

# Sums of doubles depend on the order of addition, so they are compared at this many decimals.
DECIMALS = 6


def finite_or_null(number: str) -> str:
    """Replace NaN and infinities with null, and normalize -0 to 0.

    ``x - x`` is 0 for a finite ``x`` and NaN otherwise. The expression is branchless, so Spark can
    evaluate ``number`` once, which halves parsing time.
    """
    return f"nanvl(({number}) + (({number}) - ({number})), NULL)"


def parse_decimal_comma(text: str) -> str:
    """Parse a string such as ``12,5``, ``-,5`` or ``1,2E-03`` as a double; null if invalid."""
    normalized = (
        f"if({text} RLIKE r'{_NUMBER_CHARACTERS}', replace({text}, ',', '.'), NULL)"
    )
    return finite_or_null(f"try_cast({normalized} AS double)")


def is_number(text: str) -> str:
    """Check whether :func:`parse_decimal_comma` can parse the string."""
    return f"({parse_decimal_comma(text)} IS NOT NULL)"


def truncate(number: str) -> str:
    """Truncate toward zero; null outside the signed 64-bit range."""
    return f"CASE WHEN {number} >= -pow(2, 63) AND {number} < pow(2, 63) THEN bigint({number}) END"


def rounded(number: str) -> str:
    """Round to ``DECIMALS`` places to remove floating-point error before a comparison.

    Avoids Spark's ``round``, which uses BigDecimal. Scaled magnitudes of 2**52 or more have no
    fractional part, so those values are returned unchanged.
    """
    scaled = f"({number}) * 1E{DECIMALS}D"
    nearest = f"bigint({scaled} + signum({number}) / 2) / 1E{DECIMALS}D"
    return f"if(abs({scaled}) < pow(2, 52), {nearest}, {number})"


def is_positive(total: str) -> str:
    """Check whether a sum is positive after rounding."""
    return f"({total} >= 0.5E-{DECIMALS}D)"


def sum_columns(terms: Iterable[str]) -> str:
    """Sum expressions from left to right; 0 if there are none."""
    return f"({' + '.join(terms) or 0})"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row."""
    return sum_columns(f"if({condition}, 1, 0)" for condition in conditions)


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 when the denominator is 0."""
    return f"if(({denominator}) = 0, 0D, ({numerator}) / ({denominator}))"


def argmax(numbers: Sequence[str]) -> str:
    """Return the one-based index of the first occurrence of the maximum after rounding."""
    candidates = f"array({', '.join(map(rounded, numbers))})"
    return f"int(array_position({candidates}, array_max({candidates})))"


def magnitude_bucket(number: str, buckets_per_doubling: int) -> str:
    """Assign an order-preserving, log-scale histogram bucket without knowing the value range.

    Doubles span 2**-1074 to 2**1024, so the offset keeps every magnitude above bucket 0.
    """
    magnitude = f"rint((log2(abs({number})) + 1075) * {buckets_per_doubling})"
    return f"if({number} = 0, 0D, signum({number}) * {magnitude})"
