import pytest

from landloom.cli import main
from landloom.plans.catalogue import all_queries
from tests.support import csv_rows
from tests.worked_example import PROJECTED, SPLIT, parse_csv_rows, write_example

pytestmark = pytest.mark.usefixtures("spark")


def extraction_options(files) -> list[str]:
    return [
        *("--allocations", files.allocations),
        *("--region-lookup", files.regions),
        *("--basin-lookup", files.basins),
        *("--years", "2010", "2015"),
        *("--output", str(files.output)),
    ]


def split_options(files) -> list[str]:
    class_args = ["--classes", "snow", "sparse"]
    return ["--observed", files.observed, "--target", "RockIceDesert", *class_args]


def test_extract_then_split(tmp_path):
    files = write_example(tmp_path, regions="code,region_name\n1,North\n2,South\n")
    main(["extract", *extraction_options(files), "--region-id-field", "code"])
    assert csv_rows(files.output / "projected") == parse_csv_rows(PROJECTED)

    projected = str(files.output / "projected")
    main(
        [
            "split",
            "--projected",
            projected,
            "--output",
            str(files.output),
            *split_options(files),
        ]
    )
    assert csv_rows(files.output / "split") == parse_csv_rows(SPLIT)


def test_prepare_runs_extract_and_split(tmp_path):
    files = write_example(tmp_path)
    main(["prepare", *extraction_options(files), *split_options(files)])
    assert csv_rows(files.output / "split") == parse_csv_rows(SPLIT)


def test_query_saves_result_as_parquet(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "names")
    main(["query", "resolve_lookups", "--data", data_dir, "--save", output_path])
    assert "shares_id" in spark.read.parquet(output_path).columns


def test_missing_column_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "fractions",
                "--observed",
                write_example(tmp_path).observed,
                "--classes",
                "lichen",
            ]
        )
    assert "lacks the column(s) ['lichen']" in capsys.readouterr().err


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
