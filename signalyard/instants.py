"""Parse time options (``now``, relative offsets such as ``-15m``, and RFC 3339 timestamps) to epoch nanoseconds."""

import re
import time
from datetime import datetime, timedelta, timezone

SECOND = 1_000_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}

# RFC 3339, also allowing a space in place of the T and a missing zone (UTC). Groups: datetime, fraction, zone.
INSTANT_PATTERN = r"(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def parse_instant(text: str) -> int | None:
    """Parse an RFC 3339 timestamp to epoch nanoseconds. Return None if it is invalid or outside the int64 range."""
    match = re.fullmatch(INSTANT_PATTERN, text, re.ASCII)
    if not match:
        return None
    date_time, fraction, zone = match.groups()
    try:
        parsed = datetime.fromisoformat(date_time + (zone or "Z"))
    except ValueError:
        return None
    nanos = (parsed - _EPOCH) // timedelta(seconds=1) * SECOND + int(
        (fraction or "").ljust(9, "0")
    )
    return nanos if -(2**63) <= nanos < 2**63 else None


def format_instant(nanos: int) -> str:
    """Format epoch nanoseconds as RFC 3339 in UTC, with nine fractional digits or none for whole seconds."""
    seconds, fraction = divmod(nanos, SECOND)
    date_time = f"{_EPOCH + timedelta(seconds=seconds):%Y-%m-%dT%H:%M:%S}"
    return f"{date_time}.{fraction:09d}Z" if fraction else f"{date_time}Z"


def resolve_now(now: int | None) -> int:
    """Return ``now`` if given, otherwise the current time truncated to seconds. Each job reads the clock once."""
    return time.time_ns() // SECOND * SECOND if now is None else now


def resolve_bound(option_name: str, bound: str | None, now: int) -> int | None:
    """Resolve a time bound option to epoch nanoseconds, or None if it is unset."""
    text = (bound or "").strip()
    if not text:
        return None
    if text.lower() == "now":
        return now
    if offset_match := re.fullmatch(r"-([0-9]+)([smhd])", text):
        return max(now - int(offset_match[1]) * UNITS[offset_match[2]], -(2**63))
    instant = parse_instant(text)
    if instant is None:
        raise ValueError(
            f"{option_name} {bound!r} is not 'now', an offset such as '-15m' or an RFC 3339 instant"
        )
    return instant


def resolve_window(
    start_time: str | None, end_time: str | None, now: int | None
) -> tuple[int | None, int | None]:
    """Resolve both window bounds against the same ``now``. Either side may be unbounded."""
    now = resolve_now(now)
    return resolve_bound("start_time", start_time, now), resolve_bound(
        "end_time", end_time, now
    )


def resolve_interval(
    start_time: str, end_time: str, now: int | None
) -> tuple[int, int]:
    """Resolve the bounds of a metric interval. Both are required, and the start must precede the end."""
    start, end = resolve_window(start_time, end_time, now)
    if start is None or end is None or start >= end:
        raise ValueError("start_time must be before end_time")
    return start, end
