"""Date and time expressions on UTC ``timestamp_ntz`` values, independent of session time zone."""

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_UTC_OFFSET = rf"(?:Z|[+-]{_HOUR_MINUTE})?"
# ISO 8601 with second precision, and a variant where time, seconds and fractions are optional.
ISO_SECONDS_PATTERN = rf"\A{_DATE}[T ]{_HOUR_MINUTE}:[0-5]\d{_UTC_OFFSET}\z"
ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE}(?:[T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d+)?)?{_UTC_OFFSET})?\z"
)

# The calendar fields of a transaction. Monday is weekday 0.
CALENDAR_FIELDS = {
    "hour_of_day": "hour(start_time)",
    "day_of_month": "dayofmonth(start_time)",
    "month_of_year": "month(start_time)",
    "day_of_week": "weekday(start_time)",
    "day_of_year": "dayofyear(start_time)",
}


def parse_utc_timestamp(text: str, pattern: str) -> str:
    """Return SQL that parses ``text`` to UTC. A ``pattern`` mismatch or invalid date yields null."""
    has_offset = f"length({text}) > 16 AND substring({text}, -6, 1) IN ('+', '-')"
    local_ts = f"if({has_offset}, left({text}, length({text}) - 6), btrim({text}, 'Z'))"
    sign = f"if(substring({text}, -6, 1) = '-', -1, 1)"
    minutes = f"int(substring({text}, -5, 2)) * 60 + int(substring({text}, -2))"
    offset = f"make_dt_interval(0, 0, if({has_offset}, {sign} * ({minutes}), 0))"
    return f"if({text} RLIKE r'{pattern}', try_cast({local_ts} AS timestamp_ntz) - {offset}, NULL)"


def recency_days(last_start: str, reference_time: str) -> str:
    """Return SQL for full 24-hour periods from ``last_start`` to a day after ``reference_time``."""
    return f"extract(DAY FROM {reference_time} - {last_start}) + 1"


def start_of_hour(timestamp: str) -> str:
    """Return SQL that truncates to the hour. ``date_trunc`` would use the session time zone."""
    return f"CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"


def start_of_month(timestamp: str) -> str:
    """Return SQL for the first day of the month, as a date."""
    return f"trunc(date({timestamp}), 'month')"
