import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from gamelake.schemas import LONG, STRING, schema
from gamelake.sources.tables import (
    WriteMode,
    has_parquet_data,
    read_parquet,
    write_parquet,
)
from gamelake.sources.versioned import VersionedTable
from tests.support.compare import collect_sorted_tuples
from tests.support.games import get_file_mtimes, get_data_files

SCORES_SCHEMA = schema(username=STRING, points=LONG)


def make_scores_df(spark, *rows):
    return spark.createDataFrame(rows, SCORES_SCHEMA)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (WriteMode.REPLACE_PARTITIONS, [(None, 3), ("007", 9), ("ann", 2)]),
        (WriteMode.REPLACE_ALL, [("007", 9)]),
    ],
)
def test_partitioned_table_overwrite_respects_write_mode(
    spark, tmp_path, mode, expected
):
    path = str(tmp_path / "table")
    partition_columns = ["username"]
    write_parquet(
        make_scores_df(spark, ("007", 1), ("ann", 2), (None, 3)),
        path,
        partition_by=partition_columns,
    )
    write_parquet(
        make_scores_df(spark, ("007", 9)),
        path,
        mode=mode,
        partition_by=partition_columns,
    )
    assert collect_sorted_tuples(read_parquet(spark, path, SCORES_SCHEMA)) == expected


def test_fail_if_exists_leaves_files_unchanged(spark, tmp_path):
    path = str(tmp_path / "table")
    write_parquet(
        make_scores_df(spark, ("ann", 1)), path, mode=WriteMode.FAIL_IF_EXISTS
    )
    before = get_file_mtimes(path)
    with pytest.raises(FileExistsError):
        write_parquet(
            make_scores_df(spark, ("bob", 2)), path, mode=WriteMode.FAIL_IF_EXISTS
        )
    assert get_file_mtimes(path) == before


def test_single_file_option_writes_one_snappy_file(spark, tmp_path):
    assert not has_parquet_data(spark, str(tmp_path))
    write_parquet(
        spark.range(100, numPartitions=4), str(tmp_path / "table"), single_file=True
    )
    [file] = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    assert has_parquet_data(spark, str(tmp_path))


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), SCORES_SCHEMA, buckets=8)
        table.overwrite(
            make_scores_df(spark, *((f"player{number}", 1) for number in range(20)))
        )
        return table

    @staticmethod
    def add_point(spark, table, batch_id=None):
        point_df = make_scores_df(spark, ("player3", 1))
        table.update(
            point_df.select("username"),
            lambda existing_df: existing_df.union(point_df),
            batch_id,
        )

    def test_update_writes_only_rows_for_affected_keys(self, spark, table, tmp_path):
        before = table.read()
        mtimes = get_file_mtimes(tmp_path)
        self.add_point(spark, table)
        assert (before.count(), table.read().count()) == (20, 21)
        assert mtimes.items() <= get_file_mtimes(tmp_path).items()
        [new_file] = get_data_files(table.read()) - get_data_files(before)
        assert (
            collect_sorted_tuples(spark.read.parquet(new_file)) == [("player3", 1)] * 2
        )

    def test_failed_update_leaves_table_unchanged(self, table):
        before = collect_sorted_tuples(table.read())
        failing_expr = when(
            col("username") == "player9", raise_error("stop")
        ).otherwise(5)
        with pytest.raises(SparkRuntimeException):
            table.update(
                table.read(),
                lambda existing_df: existing_df.withColumn("points", failing_expr),
            )
        assert collect_sorted_tuples(table.read()) == before

    def test_replayed_batch_is_skipped(self, spark, table):
        for batch_id in (0, 0, 1, 0):
            self.add_point(spark, table, batch_id)
        assert table.read().count() == 22

    def test_update_can_delete_all_rows(self, table):
        table.update(table.read(), lambda existing_df: existing_df.limit(0))
        assert collect_sorted_tuples(table.read()) == []
        assert table.compact().files_after == 0

    def test_initial_bucket_count_is_preserved(self, spark, table, tmp_path):
        self.add_point(
            spark, VersionedTable(spark, str(tmp_path), SCORES_SCHEMA, buckets=3)
        )
        assert table.read().count() == 21

    def test_replace_supports_null_keys_and_varying_key_columns(
        self, either_spark, tmp_path
    ):
        table = VersionedTable(either_spark, str(tmp_path), SCORES_SCHEMA, buckets=2)
        table.overwrite(
            make_scores_df(either_spark, (None, 1), *(("ann", n) for n in range(20)))
        )
        table.replace(
            make_scores_df(either_spark, (None, 1), ("ann", 2)),
            make_scores_df(either_spark, (None, 5)),
        )
        ann_df = make_scores_df(either_spark, ("ann", 2))
        table.replace(ann_df.select("username"), ann_df)
        assert collect_sorted_tuples(table.read()) == [(None, 5), ("ann", 2)]

    def test_compaction_preserves_rows_and_removes_obsolete_files(
        self, spark, table, tmp_path
    ):
        for _ in range(2):
            self.add_point(spark, table)
        before = collect_sorted_tuples(table.read())
        report = VersionedTable.open(spark, str(tmp_path)).compact()
        assert collect_sorted_tuples(table.read()) == before
        assert (
            sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
            == 22
        )
        assert (
            report.files_before
            > report.files_after
            == len(list(tmp_path.glob("*/bucket=*")))
        )
        assert report.unused_folders == []

        mtimes = get_file_mtimes(tmp_path)
        table.compact()
        assert get_file_mtimes(tmp_path) == mtimes
        self.add_point(spark, table)
        assert table.read().count() == 23

    def test_compaction_reports_but_does_not_delete_folders_from_other_runs(
        self, spark, table, tmp_path_factory, tmp_path
    ):
        copy_dir = shutil.copytree(tmp_path, tmp_path_factory.mktemp("other") / "table")
        mtimes = get_file_mtimes(copy_dir)
        report = VersionedTable.open(spark, str(copy_dir)).compact(target_bytes=500)
        assert mtimes.items() <= get_file_mtimes(copy_dir).items()
        assert len(report.unused_folders) == 1
        assert report.files_after > report.files_before
