"""Mappings between the logging service's nine severity names and OpenTelemetry severity numbers."""

from signalyard.functions.sql import coalesce, lookup
from signalyard.functions.text import trim, upper

# Maps the logging service's severity names to OpenTelemetry severity numbers.
SEVERITY_NUMBERS = {
    "DEFAULT": 0,
    "DEBUG": 5,
    "INFO": 9,
    "NOTICE": 10,
    "WARNING": 13,
    "ERROR": 17,
    "CRITICAL": 21,
    "ALERT": 22,
    "EMERGENCY": 24,
}

# Maps level names used by common loggers to the service's severity names.
SEVERITY_SYNONYMS = {
    "TRACE": "DEBUG",
    "WARN": "WARNING",
    "FATAL": "CRITICAL",
    "PANIC": "EMERGENCY",
}

# Inclusive range of OpenTelemetry severity numbers exported under each name.
SEVERITY_RANGES = {
    "DEBUG": (1, 8),
    "INFO": (9, 12),
    "WARNING": (13, 16),
    "ERROR": (17, 20),
    "CRITICAL": (21, 21),
    "ALERT": (22, 22),
    "EMERGENCY": (23, 24),
}

WARNING = SEVERITY_NUMBERS["WARNING"]
ERROR = SEVERITY_NUMBERS["ERROR"]
FATAL = SEVERITY_NUMBERS["CRITICAL"]

IS_ERROR = f"(severity_number >= {ERROR} IS TRUE)"


def severity_number(text: str) -> str:
    """Map a case-insensitive severity name to its number. Unknown names map to 0 and null stays null."""
    # Reject non-ASCII text first, because uppercasing maps some non-ASCII letters to ASCII.
    number = f"IF(octet_length({text}) = length({text}), {lookup(f'upper({text})', SEVERITY_NUMBERS)}, NULL)"
    return f"IF({text} IS NULL, NULL, coalesce({number}, 0))"


def canonical_severity(text: str, number: str = "NULL") -> str:
    """Normalize a free-form level to a service severity name by text, falling back to number, then ``DEFAULT``."""
    canonical_names = {name: name for name in SEVERITY_NUMBERS} | SEVERITY_SYNONYMS
    when_clauses = " ".join(
        f"WHEN {number} BETWEEN {low} AND {high} THEN '{name}'"
        for name, (low, high) in SEVERITY_RANGES.items()
    )
    return coalesce(
        lookup(upper(trim(text)), canonical_names),
        f"CASE {when_clauses} ELSE 'DEFAULT' END",
    )
