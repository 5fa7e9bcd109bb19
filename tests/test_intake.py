"""Tests for CSV ingestion. All input files are synthetic, and many are deliberately malformed."""

import random
import re

import pytest

from landloom import ingest_folder
from landloom.cli import main
from landloom.distributed import running
from tests.support import csv_rows, settings, collect_sorted_tuples
from tests.worked_example import PROJECTED, parse_csv_rows, write_example

FIELD = re.compile(r'"(?:[^"]|"")*+"|[^",\n]*?(?=\r?\n|[",])')
LINE_END = re.compile(r"\r?\n")


def parse_sequentially(file_name: str, content: str) -> list[tuple]:
    """Parse a CSV file's content into records in a single sequential pass."""
    content += "" if content.endswith("\n") else "\n"
    records = []
    column_count = None
    start = 0
    line_no = 1
    while start < len(content):
        position = FIELD.match(content, start).end()
        field_count = 1
        while content[position] == ",":
            position = FIELD.match(content, position + 1).end()
            field_count = field_count + 1
        line_end = LINE_END.match(content, position)
        is_valid = line_end and (not records or field_count == column_count)
        stop = line_end.end() if is_valid else content.index("\n", start) + 1
        text = content[start : stop - 1].removesuffix("\r")
        if text:
            status = "rejected" if not is_valid else "accepted" if records else "header"
            column_count = field_count if status == "header" else column_count
            records.append((file_name, line_no, text.count("\n") + 1, text, status))
        start = stop
        line_no = line_no + text.count("\n") + 1
    return records


def write_files(folder, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content, encoding="utf-8", newline="")
    return str(folder)


EXAMPLE_CSV = (
    'a,b\r\n1,"two\r\n\nlines"\r\n\n2,"unclosed\n3,"x"\n4,"one\ntoo",many\n5,last'
)


def test_sequential_parser_classifies_example_records():
    assert [record[1:] for record in parse_sequentially("", EXAMPLE_CSV)] == [
        (1, 1, "a,b", "header"),
        (2, 3, '1,"two\r\n\nlines"', "accepted"),
        (6, 1, '2,"unclosed', "rejected"),
        (7, 1, '3,"x"', "accepted"),
        (8, 1, '4,"one', "rejected"),
        (9, 1, 'too",many', "rejected"),
        (10, 1, "5,last", "accepted"),
    ]


def test_ingest_across_input_splits_matches_sequential_parser(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    headers = ["a\n", "a,b\n", '\r\n"a\n",b\r\n', "a,b,c\n", 'a"\n', '"a\n']
    tokens = [*'""\n\n\n,,é', "\r\n", '""', '"\n', '","\n']
    files = {
        f"in +%20é/{index}.csv": headers[index % 6]
        + "".join(rng.choices(tokens, k=400))
        for index in range(30)
    }
    files |= {
        "worked.csv": EXAMPLE_CSV,
        "empty.csv": "",
        "toggles.csv": "a\n" + '"\n' * 301,
    }
    monkeypatch.setattr(running, "_BLOCK_BITS", 4)
    small_splits = {
        "spark.sql.files.maxPartitionBytes": 500,
        "spark.sql.files.maxPartitionNum": 8,
    }
    input_dir = write_files(tmp_path / "in box", files)
    with settings(spark, small_splits):
        records = ingest_folder(spark, input_dir, str(tmp_path / "out"))
    expected = sorted(
        record for file in files.items() for record in parse_sequentially(*file)
    )
    assert collect_sorted_tuples(records) == expected
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    expected_locations = [record[:2] for record in expected if record[4] == "rejected"]
    assert collect_sorted_tuples(rejected, "file_name", "line_no") == expected_locations


def test_cli_reports_loads_extracts_and_splits_ingested_files(spark, tmp_path):
    example = write_example(tmp_path)
    files = {
        "export.csv": (tmp_path / "allocations.csv")
        .read_text()
        .replace(",alt,", ',"a\nlt",'),
        "cover.csv": '\nsparse,note,snow,basin_id,region_id\n3,"a\nb",1,1,1\n9,cut\n',
        "wide.csv": '1,landclass,2010,metric_id,region_id\n"0\n07",RockIceDesert,8,1,1\n',
        "short.csv": "region,land-allocation,Year\nNorth,Forest_Alpha,2010\n",
    }
    ingested = str(tmp_path / "ingested")
    output = str(example.output)
    main(
        [
            "ingest",
            "--folder",
            write_files(tmp_path / "in", files),
            "--output",
            ingested,
        ]
    )

    main(["report-files", "--ingested", ingested, "--save", str(tmp_path / "report")])
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "report"))) == [
        ("cover.csv", "observed", "", 2, 1, 0, 1),
        ("export.csv", "allocation", "", 14, 0, 0, 14),
        ("short.csv", "allocation", "value", 1, 0, 0, 0),
        ("wide.csv", "projected", "", 1, 0, 0, 1),
    ]

    common_args = ["--ingested", ingested, "--output", output]
    loaded = str(tmp_path / "loaded")
    main(["load-files", *common_args, "--kind", "allocation", "--save", loaded])
    lookup_args = ["--region-lookup", example.regions, "--basin-lookup", example.basins]
    main(["extract", "--allocations", loaded, *lookup_args, "--output", output])
    assert csv_rows(example.output / "projected") == parse_csv_rows(PROJECTED)

    main(
        [
            "split-files",
            *common_args,
            "--target",
            "RockIceDesert",
            "--classes",
            "snow",
            "sparse",
        ]
    )
    assert csv_rows(example.output / "split")[1:] == [
        ["0\n07", "sparse", "6.0", "1", "1"],
        ["0\n07", "snow", "2.0", "1", "1"],
    ]


def test_ingest_rejects_non_directory_path(spark, tmp_path):
    with pytest.raises(ValueError, match="not a folder"):
        ingest_folder(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_ingest_rejects_and_lists_hidden_paths_spark_would_skip(spark, tmp_path):
    files = {
        "a.csv": "a\n",
        "_SUCCESS": "",
        "_day=1/b.csv": "b\n",
        "deep/.DS_Store": "",
    }
    records = ingest_folder(
        spark, write_files(tmp_path / "fine", files), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(records, "file_name") == [
        ("_day=1/b.csv",),
        ("a.csv",),
    ]
    hidden = {"_b.csv": "b\n", "_late/c.csv": "c\n", "deep/er/.d.csv": "d\n"}
    with pytest.raises(
        ValueError, match=r"in/_b\.csv, .*in/_late, .*in/deep/er/\.d\.csv$"
    ):
        ingest_folder(
            spark, write_files(tmp_path / "in", files | hidden), str(tmp_path / "out")
        )
