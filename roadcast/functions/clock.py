"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from roadcast.functions.sql import Sql, full_match

# Period lengths in seconds.
MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# (start, end), both inclusive.
TimeRange = tuple[datetime, datetime]


def from_seconds(seconds: int) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return EPOCH + timedelta(seconds=seconds)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive values are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Sql:
    """Convert a datetime to a SQL timestamp literal."""
    return f"timestamp_micros({(to_utc(dt) - EPOCH) // timedelta(microseconds=1)})"


def period_number(ts: Sql, seconds: int) -> Sql:
    """Return the number of whole periods of the given length between the epoch and `ts`."""
    return f"floor(unix_seconds({ts}) / {seconds})"


def period_start(ts: Sql, seconds: int) -> Sql:
    """Truncate `ts` to the start of its period."""
    return f"timestamp_seconds({period_number(ts, seconds)} * {seconds})"


def period_of_day(ts: Sql, seconds: int) -> Sql:
    """Return the zero-based index within the day of the period containing `ts`."""
    return f"int(pmod({period_number(ts, seconds)}, {DAY // seconds}))"


def periods(ts: Sql, **grains: int) -> Sql:
    """Build a generator that emits one `(grain, period_start)` row per named period length."""
    rows = ", ".join(
        f"'{name}', {period_start(ts, length)}" for name, length in grains.items()
    )
    return f"stack({len(grains)}, {rows}) AS (grain, period_start)"


def truncate_to_minute(ts: Sql) -> Sql:
    """Truncate `ts` to the start of its minute."""
    return period_start(ts, MINUTE)


def to_utc_date(ts: Sql) -> Sql:
    """Return the UTC date of `ts`."""
    return f"date_from_unix_date(int({period_number(ts, DAY)}))"


def add_minutes(ts: Sql, minutes: Sql | int) -> Sql:
    """Add `minutes`, which may be negative, to `ts`."""
    return f"timestamp_micros(unix_micros({ts}) + ({minutes}) * {MINUTE * MICROS_PER_SECOND}L)"


def micros_between(start: Sql, end: Sql) -> Sql:
    """Return the number of microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def minutes_between(start: Sql, end: Sql) -> Sql:
    """Return the number of whole minutes from `start` to `end`."""
    return f"({micros_between(start, end)} div {MINUTE * MICROS_PER_SECOND})"


def exceeds_duration(start: Sql, end: Sql, seconds: int) -> Sql:
    """Check whether the time from `start` to `end` is strictly greater than `seconds`."""
    return f"({micros_between(start, end)} > {seconds * MICROS_PER_SECOND})"


def date_digits(ts: Sql) -> Sql:
    """Format the date of `ts` as `yyyyMMdd`."""
    return f"replace(string({to_utc_date(ts)}), '-', '')"


def time_digits(ts: Sql) -> Sql:
    """Format the time of day of `ts` as `HHmm`."""
    minute_of_day = period_of_day(ts, MINUTE)
    return f"lpad(string({minute_of_day} div 60 * 100 + {minute_of_day} % 60), 4, '0')"


def second_digits(ts: Sql) -> Sql:
    """Format the seconds field of `ts` as `ss`."""
    return f"lpad(string(pmod(unix_seconds({ts}), {MINUTE})), 2, '0')"


def parse_minute_digits(date: Sql, time: Sql) -> Sql:
    """Parse a `yyyyMMdd` date and an `HHmm` time into a timestamp, or null if invalid."""
    iso_date = f"concat_ws('-', substr({date}, 1, 4), substr({date}, 5, 2), substr({date}, 7, 2))"
    return _try_make_timestamp(
        iso_date, f"substr({time}, 1, 2)", f"substr({time}, 3, 2)"
    )


def extract_day_start(text: Sql, pattern: str) -> Sql:
    """Return the start of the `yyyyMMdd` date captured by `pattern`, falling back to the epoch."""
    digits = f"nullif(regexp_extract({text}, '{pattern}', 1), '')"
    return (
        f"coalesce({parse_minute_digits(digits, repr('0000'))}, timestamp_seconds(0))"
    )


def utc_to_local(ts: Sql, zone: str) -> Sql:
    """Convert `ts` to wall-clock time in `zone`, represented as a UTC timestamp."""
    return f"from_utc_timestamp({ts}, {zone!r})"


def local_to_utc(local_ts: Sql, zone: str) -> Sql:
    """Invert `utc_to_local`, returning null for nonexistent local times (such as a DST gap).

    Ambiguous times resolve to the later instant. Spark's built-in conversion picks the earlier one,
    so the next day's UTC offset is tried as well.
    """
    next_day = add_minutes(local_ts, DAY // MINUTE)
    next_day_offset = micros_between(next_day, utc_to_local(next_day, zone))
    later_candidate = f"timestamp_micros(unix_micros({local_ts}) - {next_day_offset})"
    candidates = f"array(to_utc_timestamp({local_ts}, {zone!r}), {later_candidate})"
    return f"array_max(filter({candidates}, guess -> {utc_to_local('guess', zone)} = {local_ts}))"


def parse_minute(text: Sql) -> Sql:
    """Parse a string in exactly the format `yyyy-MM-dd HH:mm`, returning null if invalid."""
    is_well_formed = full_match(text, "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}")
    minute_ts = _try_make_timestamp(
        f"substr({text}, 1, 10)", f"substr({text}, 12, 2)", f"substr({text}, 15)"
    )
    return f"CASE WHEN {is_well_formed} THEN {minute_ts} END"


def _try_make_timestamp(date: Sql, hour: Sql, minute: Sql) -> Sql:
    """Build a timestamp. Invalid dates and times, including year 0, give null and never roll over."""
    seconds = (
        f"unix_date(try_cast({date} AS DATE)) * {DAY}L"
        f" + try_cast({hour} AS INT) * {HOUR} + try_cast({minute} AS INT) * {MINUTE}"
    )
    in_range = f"{hour} < '24' AND {minute} < '60' AND {date} >= '0001'"
    return f"CASE WHEN {in_range} THEN timestamp_seconds({seconds}) END"
