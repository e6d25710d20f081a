"""SQL expressions for timestamps stored as BIGINT epoch nanoseconds.

Spark timestamps have microsecond precision and doubles cannot represent epoch nanoseconds exactly, so this module
uses integer arithmetic. Results are independent of the session time zone.
"""

from signalyard.functions.text import extract, full_match
from signalyard.instants import DAY, INSTANT_PATTERN, SECOND


def parse_nanos(text: str, prefix: str = "") -> str:
    """Parse RFC 3339 text after ``prefix`` to epoch nanoseconds; null on malformed text, invalid dates or overflow."""
    datetime_pos = len(prefix) + 1
    fraction_pos = len(prefix) + 20
    utc_offset = f"(CAST(substr({text}, -5, 2) AS INT) * 3600 + CAST(substr({text}, -2) AS INT) * 60)"
    seconds = f"""unix_seconds(try_cast(concat(substr({text}, {datetime_pos}, 19), 'Z') AS TIMESTAMP))
        + CASE WHEN endswith({text}, 'Z') OR substr({text}, -6, 1) NOT IN ('+', '-') THEN 0
            ELSE IF(contains({text}, '+'), -1, 1) * {utc_offset} END"""
    digits = extract(f"substr({text}, {fraction_pos})", r"\d+", 0)
    fraction = f"IF(contains({text}, '.'), CAST(rpad({digits}, 9, '0') AS INT), 0)"
    nanos = f"CAST({seconds} AS DECIMAL(12, 0)) * {SECOND} + {fraction}"
    return f"IF({full_match(text, prefix + INSTANT_PATTERN)}, try_cast({nanos} AS BIGINT), NULL)"


def format_nanos(nanos: str) -> str:
    """Format epoch nanoseconds as RFC 3339 in UTC, with nine fractional digits or none for whole seconds."""
    date_time = f"CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {floor_div(nanos, SECOND)} * INTERVAL '1' SECOND AS STRING)"
    fraction = f"pmod({nanos}, {SECOND})"
    fraction_suffix = (
        f"IF({fraction} = 0, '', concat('.', lpad(CAST({fraction} AS STRING), 9, '0')))"
    )
    return f"concat(replace({date_time}, ' ', 'T'), {fraction_suffix}, 'Z')"


def floor_div(value: str, divisor: int | str) -> str:
    """Divide and round down. ``div`` alone truncates toward zero, which is wrong for timestamps before 1970."""
    return f"({value} div {divisor} - IF({value} % {divisor} < 0, 1, 0))"


def format_date(nanos: str) -> str:
    """Format epoch nanoseconds as a ``YYYY-MM-DD`` date in UTC."""
    return f"CAST(date_from_unix_date(CAST({floor_div(nanos, DAY)} AS INT)) AS STRING)"


def to_timestamp(nanos: str) -> str:
    """Convert epoch nanoseconds to a Spark timestamp, rounding down to microseconds."""
    return f"timestamp_micros({floor_div(nanos, 1000)})"


def from_timestamp(timestamp: str) -> str:
    """Convert a Spark timestamp to epoch nanoseconds, or null on BIGINT overflow."""
    return f"try_multiply(unix_micros({timestamp}), 1000L)"


def window_start(nanos: str, width: int) -> str:
    """Return the start timestamp of the tumbling window ``[start, start + width)`` containing ``nanos``."""
    return f"timestamp_micros({floor_div(nanos, width)} * {width // 1000}L)"


def period_end(nanos: str, period: int | str) -> str:
    """Return the end of the period ``(end - period, end]`` containing ``nanos``, in nanoseconds; null on overflow."""
    return f"try_add({nanos}, pmod(-({nanos} % {period}), {period}))"


def seconds_between(start: str, end: str) -> str:
    """Return ``end - start`` in seconds, falling back to doubles if the difference overflows BIGINT."""
    return f"(coalesce(try_subtract({end}, {start}), CAST({end} AS DOUBLE) - CAST({start} AS DOUBLE)) / 1e9)"


def saturating_add(nanos: str, delta: int) -> str:
    """Return ``nanos + delta``, clamped to the BIGINT range instead of overflowing."""
    if delta >= 0:
        return f"(IF({nanos} > {2**63 - 1 - delta}L, {2**63 - 1 - delta}L, {nanos}) + {delta}L)"
    return (
        f"(IF({nanos} < {-(2**63) - delta}L, {-(2**63) - delta}L, {nanos}) - {-delta}L)"
    )
