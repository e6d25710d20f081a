"""Test the helpers that transfer document batches between Spark and Python."""

from signalyard.llm.frames import (
    BATCH_BYTES_SETTING,
    with_arrow_batch_bytes,
    map_batches,
)
from tests.llm.corpus import make_documents_df


def test_batches_are_split_by_size_and_long_text_stays_intact(spark):
    texts = ["a" * 1000] * 50 + ["b" * 100_000] + ["c" * 1000] * 50
    docs_df = (
        make_documents_df(spark, list(enumerate(texts)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )

    def get_text_lengths(batches):
        return ([[list(map(len, batch["text"].to_pylist()))]] for batch in batches)

    batches = [
        row.lengths
        for row in map_batches(
            with_arrow_batch_bytes(docs_df, 10_000),
            get_text_lengths,
            "lengths ARRAY<INT>",
        ).collect()
    ]
    assert [length for batch in batches for length in batch] == list(map(len, texts))
    assert max(sum(batch[:-1]) for batch in batches) <= 10_000


def test_batch_size_override_leaves_caller_session_unchanged_and_inherits_other_settings(
    spark, set_conf
):
    set_conf(BATCH_BYTES_SETTING, "123456")
    set_conf("spark.sql.shuffle.partitions", "7")
    df = with_arrow_batch_bytes(spark.range(3), 10_000)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "123456"
    assert (
        df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "7"
        and df.count() == 3
    )
    assert (
        spark.sql("SHOW TABLES IN global_temp")
        .where("namespace = 'global_temp'")
        .isEmpty()
    )
