"""String functions that follow the telemetry services' ASCII-only rules for case and whitespace."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from signalyard.functions.sql import quote


def non_empty(text: str) -> str:
    return f"nullif({text}, '')"


def trim(text: str) -> str:
    """Strip leading and trailing ASCII whitespace. Spark's built-in ``trim`` only strips spaces."""
    return f"btrim({text}, {quote(whitespace)})"


def upper(text: str) -> str:
    return _change_case(text, "upper", ascii_lowercase, ascii_uppercase)


def lower(text: str) -> str:
    return _change_case(text, "lower", ascii_uppercase, ascii_lowercase)


def _change_case(text: str, function: str, source: str, target: str) -> str:
    """Convert the case of ASCII letters only. ``translate`` is slow, so pure ASCII input uses ``function`` instead."""
    return f"IF(octet_length({text}) = length({text}), {function}({text}), translate({text}, '{source}', '{target}'))"


def full_match(text: str, pattern: str) -> str:
    """Test whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {quote(anchored_pattern)})"


def extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, or ``''`` if there is no match."""
    return f"regexp_extract({text}, {quote(pattern)}, {group})"


def regex_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {quote(pattern)}, {quote(replacement)})"


def replace(text: str, old: str, new: str) -> str:
    return f"replace({text}, {quote(old)}, {quote(new)})"


def remove_prefix(text: str, prefix: str) -> str:
    return f"IF(startswith({text}, {quote(prefix)}), substr({text}, {len(prefix) + 1}), {text})"


def to_snake_case(text: str) -> str:
    """Convert to snake_case. No ``_`` is inserted before a capital that comes first or follows ``.`` or ``_``."""
    separated = regex_replace(text, "(?<=[^._])(?=[A-Z])", "_")
    return f"IF(lower({text}) = {text}, {text}, translate({separated}, '{ascii_uppercase}', '{ascii_lowercase}'))"
