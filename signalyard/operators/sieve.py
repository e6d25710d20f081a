"""Pre-filter a large stored table to the keys of an incoming batch before any shuffle.

Two filters run in the scan stage. A pushed-down predicate on the first key column lets Parquet skip files, row groups
and pages using min/max statistics and Bloom filters. A semi-join then drops nearly all remaining unmatched rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate, is_in, select
from signalyard.functions.time import floor_div
from signalyard.instants import DAY

TIME = "time_unix_nano"

# Limits on the IN-list values and time ranges in one Parquet predicate, and the number of time buckets they come from.
MAX_VALUES = 1000
MAX_RANGES = 16
_NUM_CELLS = 4096

# The batch's keys are broadcast as a blocked Bloom filter: each key sets its bits within a single 64-bit word.
# The false positive rate is one in a million at 50,000 keys and 1% at ten million keys.
_BLOOM_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class Sieve:
    """Null-safe approximate filter that keeps every row matching a batch's keys, plus a few false positives."""

    key: Sequence[str]
    condition: str
    words: DataFrame

    @classmethod
    def of(cls, load: DataFrame, key: Sequence[str], size: int, days: int) -> "Sieve":
        """Build the filter for a materialized ``load`` of at most ``size`` rows.

        ``days`` is the number of days that its timestamps, if any, fall on.
        """
        if key[0] == TIME:
            condition = build_time_predicate(load, days)
        elif size <= MAX_VALUES and dict(load.dtypes).get(key[0]) == "string":
            condition = _null_safe_in(
                key[0], {value for (value,) in load.select(key[0]).collect()}
            )
        else:
            condition = "true"
        word, mask = _bloom_filter_position(key)
        return cls(
            key,
            condition,
            aggregate(
                select(load, _word=word, bits=mask), ["_word"], _bits="bit_or(bits)"
            ),
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        word, mask = _bloom_filter_position(self.key)
        might_contain = F.expr(f"{word} = _word AND ({mask} & ~_bits) = 0")
        return rows.where(self.condition).join(
            F.broadcast(self.words), might_contain, "left_semi"
        )


def build_time_predicate(load: DataFrame, days: int) -> str:
    """Build a compact predicate that matches every timestamp in a batch, with few false positives.

    A batch is mostly a dense range of recent rows, plus sparse late-arriving rows with much older timestamps. These
    outliers go into an IN list so that they do not widen a range. The rest is split into ranges at the largest gaps.
    """
    bucketed = select(
        load, TIME, cell=floor_div(TIME, max(days, 1) * DAY // _NUM_CELLS)
    )
    buckets = aggregate(
        bucketed, ["cell"], low=f"min({TIME})", high=f"max({TIME})", size="count(*)"
    ).collect()
    in_values = {None for bucket in buckets if bucket.low is None}
    dense = []
    for _, low, high, size in sorted(
        bucket for bucket in buckets if bucket.low is not None
    ):
        if (size <= 2 or low == high) and len(in_values) + 2 <= MAX_VALUES:
            in_values |= {low, high}
        else:
            dense.append((low, high))
    split_indices = sorted(
        range(1, len(dense)), key=lambda i: dense[i - 1][1] - dense[i][0]
    )[: MAX_RANGES - 1]
    bounds = sorted({0, *split_indices, len(dense)})
    ranges = (
        f"{TIME} BETWEEN {dense[start][0]}L AND {dense[end - 1][1]}L"
        for start, end in pairwise(bounds)
    )
    return " OR ".join([*ranges, _null_safe_in(TIME, in_values)])


def _null_safe_in(column: str, values: set) -> str:
    return is_in(column, sorted(values - {None})) + (
        f" OR {column} IS NULL" if None in values else ""
    )


def _bloom_filter_position(key: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for a key's Bloom filter word index and its bit mask within that word."""
    key_hash = f"xxhash64({', '.join(key)})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return f"({key_hash} & {_BLOOM_FILTER_WORDS - 1})", f"({' | '.join(bits)})"
