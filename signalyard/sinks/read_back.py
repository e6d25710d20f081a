"""Join keys for matching exported rows to the data read back from their destination.

A log entry's **identity** is its timestamp and insert ID. A point's identity is its series key and end time.
"""

from pyspark.sql import DataFrame

from signalyard.functions.sql import quote, select
from signalyard.functions.time import format_nanos
from signalyard.operators.logs import INSERT_ID_ATTRIBUTE
from signalyard.operators.metrics import with_series_key
from signalyard.sinks.points import EXPORT_SERIES_KEY

# Receipt columns that identify an exported row, by export kind.
IDENTITY_COLUMNS = {
    "entries": ["entry_time", "insert_id"],
    "timeSeries": [*EXPORT_SERIES_KEY, "time_unix_nano"],
}


def select_identity_columns(df: DataFrame, kind: str, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the identity columns from a log table, a point table or a table of identities."""
    if set(IDENTITY_COLUMNS[kind]) == set(df.columns) - set(keep_cols):
        return df.select(*keep_cols, *IDENTITY_COLUMNS[kind])
    if kind == "timeSeries":
        return (
            with_series_key(df)
            .withColumnRenamed("name", "metric_type")
            .select(*keep_cols, *IDENTITY_COLUMNS[kind])
        )
    insert_id = (
        f"get_json_object(log_attributes, {quote(f'$[{INSERT_ID_ATTRIBUTE!r}]')})"
    )
    return select(
        df, *keep_cols, entry_time=format_nanos("time_unix_nano"), insert_id=insert_id
    )
