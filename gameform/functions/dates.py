"""Date helpers for feeds and job arguments, both of which use YYYY-MM-DD or MM/DD/YYYY."""

import re
from dataclasses import dataclass
from datetime import date

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
US_DATE = "([0-9]{2})/([0-9]{2})/([0-9]{4})"
SECONDS_PER_DAY = 86_400

Day = date | str


def parse_date(text: str) -> str:
    """Strictly parse a YYYY-MM-DD or MM/DD/YYYY string, returning null if it is not a valid date."""
    iso_text = rf"regexp_replace({text}, r'\A{US_DATE}\z', '$3-$1-$2')"
    return rf"try_cast(regexp_extract({iso_text}, r'\A{ISO_DATE}\z', 0) AS date)"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def month_number(day: str) -> str:
    """Return the year and month of a date as a YYYYMM integer, such as 202310."""
    return f"(100 * year({day}) + month({day}))"


def as_date(day: Day) -> date:
    """Convert a date argument to a `date`. Raises `ValueError` if it cannot be parsed."""
    if isinstance(day, date):
        return day
    iso_text = re.sub(rf"\A{US_DATE}\Z", r"\3-\1-\2", day)
    if not re.fullmatch(ISO_DATE, iso_text):
        raise ValueError(f"{day!r} is not a date written YYYY-MM-DD or MM/DD/YYYY")
    return date.fromisoformat(iso_text)


def date_literal(day: Day | None) -> str:
    """Format a date argument as a SQL date literal."""
    return "date(NULL)" if day is None else f"DATE '{as_date(day)}'"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. `None` leaves that end unbounded."""

    first: Day | None = None
    last: Day | None = None

    def __post_init__(self) -> None:
        bounds = [
            as_date(bound) for bound in (self.first, self.last) if bound is not None
        ]
        if bounds != sorted(bounds):
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def single(cls, day: Day) -> "DateRange":
        """Create a range covering a single day."""
        return cls(day, day)

    def holds(self, column: str, unit: str = "date") -> str:
        """Build a predicate checking that `column` is in range. Use `unit='year'` for year columns."""
        conditions = [
            f"{column} {comparison} {unit}({date_literal(bound)})"
            for comparison, bound in ((">=", self.first), ("<=", self.last))
            if bound is not None
        ]
        return f"({' AND '.join(conditions) or 'true'})"


ALL_DATES = DateRange()
