"""Tests for temporary working tables and their cleanup."""

from pathlib import Path

from signalyard.workspace import working_folder, write_table


def test_working_folder_cleans_up_only_its_own_tables(spark):
    before_df = write_table(spark.range(1))
    with working_folder(spark) as outer_dir:
        outer_df = write_table(spark.range(2))
        with working_folder(spark) as inner_dir:
            write_table(outer_df)
            assert len(list(Path(inner_dir).iterdir())) == 1
        assert not Path(inner_dir).exists() and outer_df.count() == 2
    after_df = write_table(before_df)
    assert not Path(outer_dir).exists() and after_df.count() == 1
