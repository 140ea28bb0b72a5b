"""SQL expressions for radio cell service quality."""

from collections.abc import Iterable

from cellmood.functions.numbers import sum_columns

# Default service score for a network with no reported KPIs.
UNREPORTED_SCORE = 0.5


def is_availability_implied(
    availability: str, newer_availabilities: Iterable[str]
) -> str:
    """Check whether availability is zero while a newer network in the same cell is available."""
    newer_in_service = " OR ".join(f"{other} != 0" for other in newer_availabilities)
    return f"({availability} = 0 AND ({newer_in_service}))"


def backfill_availability(
    availability: str, newer_availabilities: Iterable[str]
) -> str:
    """Replace zero availability with 1 when a newer network generation is available."""
    return f"if({is_availability_implied(availability, newer_availabilities)}, 1D, {availability})"


def availability_score(terms: Iterable[str]) -> str:
    """Sum a network's availability and success rates, treating a zero sum as unreported."""
    total = sum_columns(terms)
    return f"if({total} = 0, {UNREPORTED_SCORE}D, {total})"


def argmax_flag(internet_type: str, best_network_index: str) -> str:
    """Return 1 if the internet type is less than the index of the cell's best network, else 0."""
    return f"if({internet_type} < {best_network_index}, 1D, 0D)"
