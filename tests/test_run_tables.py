from landloom.sources import outputs
from landloom.sources.outputs import write_table_by_run
from tests.support import data_file_mtimes, stage_figures, collect_sorted_tuples


def test_uses_spark_writer_only_for_large_runs_and_overwrites_runs_of_any_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "_FILE_ROWS", 5, raising=False)
    output_dir = tmp_path / "the runs"

    def make_rows(**row_counts):
        return [
            (run, n) for run, count in sorted(row_counts.items()) for n in range(count)
        ]

    def write_runs(keep_other_runs, **row_counts):
        df = spark.createDataFrame(make_rows(**row_counts), "scenario string, n long")
        with stage_figures(
            spark, lambda stage: stage.outputRecords()
        ) as spark_output_counts:
            write_table_by_run(df, str(output_dir), ["n"], keep_other_runs)
        return sum(spark_output_counts), collect_sorted_tuples(
            spark.read.parquet(str(output_dir)), "scenario", "n"
        )

    assert write_runs(False, calm=2, grows=3, shrinks=9) == (
        9,
        make_rows(calm=2, grows=3, shrinks=9),
    )
    (unchanged_partition,) = output_dir.glob("run_folder=calm-*")
    mtimes_before = data_file_mtimes(unchanged_partition)
    assert write_runs(True, grows=4) == (0, make_rows(calm=2, grows=4, shrinks=9))
    assert write_runs(True, grows=7, shrinks=1) == (
        8,
        make_rows(calm=2, grows=7, shrinks=1),
    )
    assert (
        len(mtimes_before) == 1
        and data_file_mtimes(unchanged_partition) == mtimes_before
    )
    assert write_runs(False, only=1) == (0, make_rows(only=1))
