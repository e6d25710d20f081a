"""Distributed top-k selection for results that may be too large for a single task.

Spark's built-in top-k sends every partition's top rows to one task. For large k, this module finds the cutoff key
instead. Only the keys are sorted across the cluster, then counted in blocks. The bounds of the block containing the
k-th row are broadcast as a single row. Rows before that block are kept, rows after it are filtered out without a
shuffle, and only the rows within it need ranking.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from signalyard.functions.sql import identifier, struct

# Each block contains at most 2**_BLOCK_BITS keys.
_BLOCK_BITS = 16

# Up to this threshold, Spark optimizes a row_number filter into its built-in top-k.
_TOP_K_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_rows(rows: DataFrame, key: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest ``key`` expressions (nulls first), unordered; 0 means no limit."""
    if max_rows < 0:
        raise ValueError("max_rows must be 0 (unlimited) or more")
    if not max_rows:
        return rows
    spark = rows.sparkSession
    return spark.sql(
        top_k_rows_sql(
            spark, "SELECT * FROM {rows}", rows.columns, key, f"{max_rows}L"
        ),
        rows=rows,
    )


def top_k_rows_sql(
    spark: SparkSession,
    rows: str,
    columns: Sequence[str],
    key: Sequence[str],
    max_rows: str,
) -> str:
    """Build the SQL equivalent of :func:`top_k_rows` for the query ``rows``.

    Once ``max_rows`` resolves to a constant, the optimizer prunes all but one branch of the union.
    """
    threshold = max(int(spark.conf.get(_TOP_K_SETTING)), 0)
    select_list = ", ".join(map(identifier, columns))
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    sort_key = struct({f"_{i}": expr for i, expr in enumerate(key)})
    return f"""WITH
        _keyed AS (SELECT {select_list}, {sort_key} AS _key FROM ({rows})),
        _sorted AS (
            SELECT /*+ REPARTITION_BY_RANGE({num_partitions}, _key) */ *
            FROM (SELECT _key, count(*) AS _size FROM _keyed GROUP BY _key) SORT BY _key),
        _blocks AS (
            SELECT min(_key) AS _low, max(_key) AS _high, sum(_size) AS _size
            FROM (SELECT *, shiftright(monotonically_increasing_id(), {_BLOCK_BITS}) AS _block FROM _sorted)
            GROUP BY _block),
        _cut AS (
            SELECT * FROM (SELECT *, {max_rows} - (sum(_size) OVER (ORDER BY _low) - _size) AS _room FROM _blocks)
            WHERE _room > 0 ORDER BY _room LIMIT 1)
        SELECT {select_list} FROM _keyed WHERE nvl({max_rows}, 0) <= 0
        UNION ALL
        SELECT {select_list} FROM (SELECT *, row_number() OVER (ORDER BY _key) AS _row_no FROM _keyed)
        WHERE {max_rows} BETWEEN 1 AND {threshold} AND _row_no <= try_cast({max_rows} AS INT)
        UNION ALL
        SELECT {select_list} FROM (
            SELECT /*+ BROADCAST(_cut) */ *,
                row_number() OVER (PARTITION BY IF(_key < _low, xxhash64(_key), NULL) ORDER BY _key) AS _row_no
            FROM _keyed JOIN _cut ON _key <= _high)
        WHERE {max_rows} > {threshold} AND (_key < _low OR _row_no <= _room)"""
