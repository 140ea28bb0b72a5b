"""Parse the exports' date strings, most of which have no year.

A single regex checks both format and calendar validity, then fields are extracted as substrings.
Unlike a timestamp parser, this is independent of the session's time zone and parser policy.
"""

from collections.abc import Mapping
from dataclasses import dataclass

_ANY_YEAR_DAY = (
    r"(?:0?[1-9]|1[0-9]|2[0-8])\.(?:0?[1-9]|1[0-2])"
    r"|(?:29|30)\.(?:0?[13-9]|1[0-2])"
    r"|31\.(?:0?[13578]|1[02])"
)
_LEAP_DAY = r"29\.0?2"
_LEAP_YEAR = r"(?:[02468][048]|[13579][26])"
_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"

_COMPACT_ANY_YEAR_DAY = (
    r"(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])(?:29|30)"
    r"|(?:0[13578]|1[02])31"
)
_COMPACT_LEAP_DAY = rf"(?:[0-9]{{2}}(?!00){_LEAP_YEAR}|{_LEAP_YEAR}00)0229"


@dataclass(frozen=True, eq=False)
class DateFormat:
    """A date format: a validation regex and a SQL template to extract each field."""

    pattern: str
    fields: Mapping[str, str]

    def is_readable(self, text: str) -> str:
        """Check whether the string is a valid date in this format; false for null."""
        return rf"({text} IS NOT NULL AND {text} RLIKE r'\A *+(?:{self.pattern}) *+\z')"

    def cut(self, field: str, text: str) -> str:
        """Extract a field from an already validated date string."""
        return f"try_cast({self.fields[field].format(text=text)} AS int)"

    def read(self, field: str, text: str) -> str:
        """Extract a field from a date string; null if the string is null or invalid."""
        return f"CASE WHEN {self.is_readable(text)} THEN {self.cut(field, text)} END"


# d.M, as in 29.02 or 1.10
DAY_MONTH = DateFormat(
    f"{_ANY_YEAR_DAY}|{_LEAP_DAY}",
    {
        "month": "substring_index({text}, '.', -1)",
        "day": "substring_index({text}, '.', 1)",
    },
)

# d.M.yy, in the years 2000 to 2099
DAY_MONTH_YEAR = DateFormat(
    rf"(?:{_ANY_YEAR_DAY})\.[0-9]{{2}}|{_LEAP_DAY}\.{_LEAP_YEAR}",
    {
        "year": "'20' || substring_index({text}, '.', -1)",
        "month": "substring_index(substring_index({text}, '.', 2), '.', -1)",
        "day": "substring_index({text}, '.', 1)",
    },
)

# d.M H:m:s
DAY_MONTH_TIME = DateFormat(
    f"(?:{DAY_MONTH.pattern}) {_TIME}",
    {
        "month": "substring_index(substring_index({text}, '.', -1), ' ', 1)",
        "day": "substring_index({text}, '.', 1)",
        "hour": "substring_index(substring_index({text}, ':', 1), ' ', -1)",
        "minute": "substring_index(substring_index({text}, ':', 2), ':', -1)",
        "second": "substring_index({text}, ':', -1)",
    },
)

# yyyyMMdd
COMPACT_DATE = DateFormat(
    f"[0-9]{{4}}(?:{_COMPACT_ANY_YEAR_DAY})|{_COMPACT_LEAP_DAY}",
    {
        "year": "substring(trim({text}), 1, 4)",
        "month": "substring(trim({text}), 5, 2)",
        "day": "substring(trim({text}), 7, 2)",
    },
)
