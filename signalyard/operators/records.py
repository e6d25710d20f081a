"""Extract fields from a column of raw JSON records and quarantine invalid records."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from signalyard.functions.json import Json, Shape, parse_objects
from signalyard.functions.sql import extend, extend_without_pushdown, identifier, quote

RECORD = Json("_record")


def resource_key(resource_type: str, label_text: str) -> str:
    """Build the key that identifies a resource across logs, series and incidents; null if the resource has no type."""
    return f"concat({label_text}, nullif({resource_type}, ''))"


@dataclass(frozen=True)
class RecordFormat:
    """The schema of a JSON record type and the fields that can be extracted from it.

    ``fields`` are expressions over :data:`RECORD` and ``steps``, which are intermediate values shared by
    several expressions. ``verbatim`` lists the fields that copy raw JSON from the record; that JSON may contain
    numbers when the ``copies_numbers`` predicate is true.
    """

    shape: Mapping[str, Shape]
    fields: Mapping[str, str]
    steps: Mapping[str, str] = field(default_factory=dict)
    verbatim: Collection[str] = ()
    copies_numbers: str = "true"

    def table(
        self, raw_df: DataFrame, column: str, field_names: Collection[str]
    ) -> DataFrame:
        """Replace the JSON ``column`` with the requested fields; Spark computes only those that a query uses.

        Rows with malformed JSON are dropped unless the ``broken`` field is requested. Include ``column``
        in ``field_names`` to keep it.
        """
        field_exprs = self._wanted(column, field_names)
        return self._tidied(
            extend(self._parsed(raw_df, column, field_exprs), **field_exprs),
            raw_df,
            column,
            field_names,
        )

    def values(
        self,
        raw_df: DataFrame,
        column: str,
        field_names: Collection[str],
        where: str | None = None,
    ) -> DataFrame:
        """Like :meth:`table`, but evaluate each field only once. Intended for a few fields used in filters or joins.

        ``where`` is a predicate on some of the fields; the remaining fields are computed only for matching rows.
        """
        field_exprs = self._wanted(column, field_names)
        filter_fields = {
            name: sql
            for name, sql in field_exprs.items()
            if name in _words(where or "")
        }
        df = self._parsed(raw_df, column, field_exprs)
        if where:
            df = extend_without_pushdown(df, **filter_fields).where(where)
        df = extend_without_pushdown(
            df,
            **{
                name: sql
                for name, sql in field_exprs.items()
                if name not in filter_fields
            },
        )
        return self._tidied(df, raw_df, column, field_names)

    def of_items(
        self, items_df: DataFrame, column: str, field_names: Collection[str]
    ) -> DataFrame:
        """Like :meth:`table`, but for a ``column`` of objects from a larger document parsed with exact numbers.

        The objects are already valid and their numbers marked, so each is read as is and produces one row.
        """
        field_exprs = self._wanted(column, field_names)
        steps, shape = self._needs(field_exprs)
        df = extend(
            extend_without_pushdown(
                items_df, **{RECORD.sql: Json(column).parsed(shape).sql}
            ),
            **steps,
        )
        return self._tidied(extend(df, **field_exprs), items_df, column, field_names)

    def _wanted(self, column: str, field_names: Collection[str]) -> dict[str, str]:
        available_fields = {**self.fields, "broken": f"NOT {RECORD.present}"}
        return {name: available_fields[name] for name in field_names if name != column}

    def _needs(
        self, field_exprs: dict[str, str], extra_sql: str = ""
    ) -> tuple[dict[str, str], dict[str, Shape]]:
        """Return the steps and JSON members that the requested fields depend on."""
        steps = {
            name: sql
            for name, sql in self.steps.items()
            if name in _words(" ".join(field_exprs.values()))
        }
        combined_sql = " ".join([*steps.values(), *field_exprs.values(), extra_sql])
        return steps, {
            name: member_shape
            for name, member_shape in self.shape.items()
            if RECORD[name].sql in combined_sql
        }

    def _parsed(
        self, raw_df: DataFrame, column: str, field_exprs: dict[str, str]
    ) -> DataFrame:
        exact_condition = (
            self.copies_numbers if field_exprs.keys() & self.verbatim else ""
        )
        steps, shape = self._needs(field_exprs, exact_condition)
        df = parse_objects(raw_df, column, shape, RECORD.sql, exact_condition)
        return extend(
            df if "broken" in field_exprs else df.where(RECORD.present), **steps
        )

    def _tidied(
        self,
        df: DataFrame,
        raw_df: DataFrame,
        column: str,
        field_names: Collection[str],
    ) -> DataFrame:
        passthrough_cols = (
            name
            for name in raw_df.columns
            if name != column and name not in field_names
        )
        return df.selectExpr(*map(identifier, [*passthrough_cols, *field_names]))


def _words(sql: str) -> set[str]:
    return set(re.findall(r"\w+", sql))


def fail_on_invalid_rows(
    df: DataFrame, record_type: str, *context_cols: str
) -> DataFrame:
    """Make any job over ``df`` fail on the first row with a rejection ``reason``, reporting its ``context_cols``.

    Every output column is derived from the check, so neither column pruning nor predicate pushdown can bypass it.
    """
    context_args = "".join(
        f", {quote(f', {name}=')}, CAST({identifier(name)} AS STRING)"
        for name in context_cols
    )
    message = (
        f"concat_ws('', {quote(f'bad {record_type}: reason=')}, reason{context_args})"
    )
    return df.selectExpr(
        f"inline(array(IF(reason IS NULL, struct(*), raise_error({message}))))"
    )


def get_valid_rows(
    df: DataFrame, record_type: str, quarantine: str | None, *context_cols: str
) -> DataFrame:
    """Return the rows that have no rejection ``reason``.

    An invalid row fails the job unless ``quarantine`` is set to a Parquet directory, in which case the reason and
    ``context_cols`` of all invalid rows are appended there.
    """
    if quarantine is None:
        return fail_on_invalid_rows(df, record_type, *context_cols[:1]).drop("reason")
    df.where("reason IS NOT NULL").select("reason", *context_cols).write.mode(
        "append"
    ).parquet(quarantine)
    return df.where("reason IS NULL").drop("reason")
