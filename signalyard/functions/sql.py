"""Helpers for building literals, expressions, projections and aggregations with SQL strings."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPES = {
    "\\": "\\\\",
    "'": "\\'",
    "$": "\\u0024",
    **{chr(code): f"\\u{code:04X}" for code in range(32)},
}


def quote(value: str | int) -> str:
    """Format ``value`` as a SQL literal. ``$`` is escaped to prevent Spark's ``${name}`` variable substitution."""
    if isinstance(value, str):
        return "'" + "".join(_ESCAPES.get(char, char) for char in value) + "'"
    return str(value)


def identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def check_sql_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} cannot be part of a SQL name")


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate over the literal ``choices``, or ``false`` if there are none."""
    in_list = ", ".join(quote(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def coalesce(*exprs: str) -> str:
    return f"coalesce({', '.join(exprs)})"


def bind(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated once no matter how often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def lookup(value: str, mapping: Mapping[str, str | int]) -> str:
    """Look up ``value`` in a literal ``mapping``, returning null if it is missing."""
    entries = ", ".join(
        f"{quote(key)}, {quote(result)}" for key, result in mapping.items()
    )
    return f"map({entries})[{value}]"


def first_match(conditions: Mapping[str, str]) -> str:
    """Return the name of the first true condition, or null if none match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {quote(name)}" for name, condition in conditions.items()
    )
    return f"CASE {when_clauses} END"


def struct(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{quote(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def select(rows: DataFrame, /, *kept: str, **computed: str) -> DataFrame:
    """Select the ``kept`` columns followed by the ``computed`` columns."""
    return rows.selectExpr(
        *kept, *(f"{value} AS {identifier(name)}" for name, value in computed.items())
    )


def extend(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Append the ``computed`` columns to ``rows``, replacing existing columns with the same name."""
    return (
        select(rows, *_columns_except(rows, computed), **computed) if computed else rows
    )


def extend_without_pushdown(rows: DataFrame, /, **computed: str) -> DataFrame:
    """Like :func:`extend`, but block predicate pushdown for expensive columns used in a later filter or join.

    Spark pushes a filter below a projection by inlining the projected expression into each predicate term,
    which would parse the same JSON several times per row. A filter cannot be pushed below the generator that
    produces its input, so the values are passed through ``inline`` on a single-element array.
    """
    extended_df = extend(rows, **computed)
    generator_expr = f"inline(array(struct({', '.join(map(identifier, computed))})))"
    return (
        extended_df.selectExpr(*_columns_except(extended_df, computed), generator_expr)
        if computed
        else rows
    )


def _columns_except(rows: DataFrame, excluded: Mapping[str, str]) -> list[str]:
    columns = [identifier(name) for name in rows.columns if name not in excluded]
    return ["*"] if len(columns) == len(rows.columns) else columns


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Apply ``groupBy(keys).agg(...)`` with the aggregates given as SQL expressions."""
    return rows.groupBy(*keys).agg(
        *(
            F.expr(f"{value} AS {identifier(name)}")
            for name, value in aggregates.items()
        )
    )


@dataclass(frozen=True)
class Query:
    """A SQL builder that mappings accept in place of a DataFrame, to generate the body of a view or SQL function.

    ``shape`` is any DataFrame with the same columns. It only tracks the schema and is never executed.
    """

    sql: str
    shape: DataFrame

    @property
    def columns(self) -> list[str]:
        return self.shape.columns

    def selectExpr(self, *exprs: str) -> "Query":
        return Query(
            f"SELECT {', '.join(exprs)} FROM ({self.sql})",
            self.shape.selectExpr(*exprs),
        )

    def where(self, condition: str) -> "Query":
        return Query(f"SELECT * FROM ({self.sql}) WHERE {condition}", self.shape)

    def drop(self, *names: str) -> "Query":
        return self.selectExpr(
            *(identifier(name) for name in self.columns if name not in names)
        )
