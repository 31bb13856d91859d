"""Test that pushed filters and per-task scan size stay bounded as ID and file counts grow."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.checks import configured
from waymeter import execution
from waymeter.settings import LOOKUP_BYTES

FILES, ROWS_PER_FILE = 80, 100


@pytest.fixture
def many_files(spark, tmp_path):
    for file_no in range(FILES):
        ids = range(file_no * ROWS_PER_FILE, (file_no + 1) * ROWS_PER_FILE)
        pq.write_table(
            pa.table({"id": ids}), tmp_path / f"{file_no}.parquet", compression="none"
        )
    return spark.read.parquet(str(tmp_path))


def get_pushed_filters(df, capsys):
    df.explain("formatted")
    (line,) = (
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    return line


def test_small_table_with_many_files_skips_id_pushdown(spark, many_files, capsys):
    matched_df = execution.measured(spark.range(0, 5000, 5)).select_from(many_files)
    assert "In(id" not in get_pushed_filters(matched_df, capsys)
    assert matched_df.count() == 1000


@pytest.mark.parametrize(("count", "lists"), [(1000, 1), (20_000, 0)])
def test_at_most_one_in_filter_is_pushed_down(spark, many_files, capsys, count, lists):
    with configured(spark, {LOOKUP_BYTES.key: "0"}):
        matched_df = execution.measured(spark.range(0, 2 * count, 2)).select_from(
            many_files
        )
    assert get_pushed_filters(matched_df, capsys).count("In(id") == lists
    assert matched_df.count() == min(count, FILES * ROWS_PER_FILE // 2)


def test_repartition_for_grouping_bounds_partition_size(
    many_files, tmp_path, monkeypatch
):
    file_bytes = (tmp_path / "0.parquet").stat().st_size
    monkeypatch.setattr(
        execution, "_GROUPING_TASK_BYTES", 4 * file_bytes, raising=False
    )
    repartitioned_df = execution.repartition_small_scan(many_files, "id", always=True)
    partition_ids_df = repartitioned_df.selectExpr("spark_partition_id() AS no")
    max_partition_rows = (
        partition_ids_df.groupBy("no").count().selectExpr("max(count)").first()[0]
    )
    assert max_partition_rows < 5 * ROWS_PER_FILE
