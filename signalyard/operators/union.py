"""Union telemetry from multiple providers into one table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from signalyard import schemas
from signalyard.functions.sql import aggregate, identifier, select


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_telemetry(
    schema: schemas.Schema, dfs: Iterable[DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Conform ``dfs`` to a shared schema and union them. The ``keep`` columns come first and must exist in every input.

    Columns are matched case-insensitively and cast; missing columns are null and unknown columns are dropped.
    """

    def conform_to_schema(df: DataFrame) -> DataFrame:
        identifiers = {name.lower(): identifier(name) for name in df.columns}
        casts = {
            name: f"CAST({identifiers[name]} AS {type_})"
            for name, type_ in schema.items()
            if name in identifiers
        }
        return select(df, *keep, **schemas.fill_missing_columns(schema, casts))

    return union_all(map(conform_to_schema, dfs))


def aggregate_service_calls(dependencies: DataFrame) -> DataFrame:
    """Aggregate dependencies by source and target service name. Counters that no provider reports stay null."""
    return aggregate(
        dependencies,
        ["source_service", "target_service"],
        providers="sort_array(collect_set(provider))",
        edge_rows="count(*)",
        request_count="sum(request_count)",
        error_count="sum(error_count)",
        window_start="min(window_start)",
        window_end="max(window_end)",
    )
