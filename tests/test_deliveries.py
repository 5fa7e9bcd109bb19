"""Delivery ingestion tests using synthetic lines, many of which are intentionally malformed."""

from contextlib import suppress
from decimal import Decimal, InvalidOperation
from itertools import product

from pyspark.sql.functions import col, transform

from landloom.functions.csv_text import (
    decimal_number,
    field_text,
    split_raw_fields,
    whole_number,
)
from landloom.jobs.deliveries import DeliveryTable, report_deliveries, split_deliveries
from landloom.operators.deliveries import ALLOCATION_LAYOUT, PROJECTED_LAYOUT
from landloom.sources.folders import Location
from tests.support import csv_rows, table, collect_sorted_tuples


def make_inbox_df(spark, *files: tuple[str, str, list[str | None]]):
    """Build an inbox DataFrame from (name, kind, lines) tuples; None marks a missing line."""
    rows = [
        {"file_name": name, "file_kind": kind, "line_no": line_no, "line_text": text}
        for name, kind, lines in files
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    return table(spark, "inbox_lines", rows)


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_parses_csv_fields(spark):
    long_field = 'x"",' * 20_000
    expected = {
        "a,,b,": ["a", None, "b", None],
        ' a ,"b,""c""",""': [" a ", 'b,"c"', None],
        '"""",é\r,"😀"': ['"', "é\r", "😀"],
        f'"{long_field}"': [long_field.replace('""', '"')],
        '"a",' * 20_000: ["a"] * 20_000 + [None],
        '"unclosed,b': None,
        'st"ray,b': None,
        '"a"b,c': None,
        ' "a",b': None,
    }
    fields = evaluate(
        spark, lambda text: transform(split_raw_fields(text), field_text), expected
    )
    assert fields == expected


def test_parses_decimals(spark):
    expected = {"1.5": 1.5, "-.5": -0.5, "+5.": 5.0, "1E+2": 100.0, "2e-1": 0.2}
    invalid = [
        " 1",
        "1 ",
        "1\n",
        ".",
        "e5",
        "1e",
        "1.2.3",
        "1,5",
        "0x10",
        "1d",
        "inf",
        "٣",
        "-",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, decimal_number, expected) == expected


def test_parses_integers(spark):
    expected = {
        "7": 7,
        "+007": 7,
        "7.": 7,
        "-7." + "0" * 60: -7,
        "0.7e1": 7,
        "0.007E3": 7,
        "700e-2": 7,
        "1e18": 10**18,
        "0e999999999999": 0,
        "-0.0": 0,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "7.5",
        "7." + "0" * 60 + "1",
        "75e-1",
        "9223372036854775808",
        "1e19",
        " 7",
        "7x",
    ]
    expected |= dict.fromkeys(
        [*invalid, "1e999999999", "1e-999999999", "1e99999999999999"]
    )
    assert evaluate(spark, whole_number, expected) == expected


def all_texts(alphabet: str, max_len: int) -> list[str]:
    lengths = range(1, max_len + 1)
    return ["".join(chars) for n in lengths for chars in product(alphabet, repeat=n)]


def test_csv_parsing_inverts_serialization_for_all_short_lines(spark):
    max_len = 7
    field_encodings = [("a" * n, "a" * n) for n in range(max_len + 1)]
    field_encodings += [
        ('"' + text.replace('"', '""') + '"', text)
        for text in ["", *all_texts('a,"', max_len - 2)]
    ]

    def generate_valid_lines(remaining_len):
        for encoded, text in field_encodings:
            if len(encoded) <= remaining_len:
                yield encoded, [text or None]
                for rest, fields in generate_valid_lines(
                    remaining_len - len(encoded) - 1
                ):
                    yield f"{encoded},{rest}", [text or None, *fields]

    expected = dict.fromkeys(all_texts('a,"', max_len)) | dict(
        generate_valid_lines(max_len)
    )
    fields = evaluate(
        spark, lambda text: transform(split_raw_fields(text), field_text), expected
    )
    assert fields == expected


def test_number_parsing_matches_python_decimal_for_all_short_strings(spark):
    texts = all_texts("017.e-+", 5)
    expected_decimals = dict.fromkeys(texts)
    expected_integers = dict.fromkeys(texts)
    for text in texts:
        with suppress(InvalidOperation):
            number = Decimal(text)
            expected_decimals[text] = float(number)
            if number == int(number) and abs(number) < 2**63:
                expected_integers[text] = int(number)
    assert evaluate(spark, decimal_number, texts) == expected_decimals
    assert evaluate(spark, whole_number, texts) == expected_integers


ALLOCATION_LINES = [
    'value,"Year",note,region,land-allocation,value\r',
    "1.5,2010.0,x,NA,Forest_Alpha,ignored\r",
    "\r",
    'NaN,,"a, b"," padded ",,',
    "1.5,2010,x,North",
    '1.5,2010,x,No"rth,Forest_Alpha,1',
    "1.5,2147483648,x,North,Forest_Alpha,1",
    "value,Year,note,region,land-allocation,value",
]


def test_load_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    first_file = ("a.csv", "allocation", ALLOCATION_LINES)
    headerless_file = ("b.csv", "allocation", [None, "North,Forest_Alpha,2010,1"])
    new_file = (
        "c.csv",
        "allocation",
        ["region,land-allocation,Year,value,Units", "S,F_A,2015,2,km2"],
    )
    delivery_table = DeliveryTable(spark, str(tmp_path), ALLOCATION_LAYOUT)
    delivery_table.load(make_inbox_df(spark, first_file, headerless_file))
    reopened_table = DeliveryTable(spark, str(tmp_path), ALLOCATION_LAYOUT)
    reopened_table.load(make_inbox_df(spark, first_file, headerless_file, new_file))

    assert collect_sorted_tuples(reopened_table.accepted()) == [
        ("a.csv", 2, None, "NA", "Forest_Alpha", 2010, 1.5, None),
        ("a.csv", 4, None, " padded ", None, None, None, None),
        ("c.csv", 2, None, "S", "F_A", 2015, 2.0, "km2"),
    ]
    assert collect_sorted_tuples(reopened_table.rejected()) == [
        ("a.csv", 5, ALLOCATION_LINES[4], "bad_shape"),
        ("a.csv", 6, ALLOCATION_LINES[5], "bad_shape"),
        ("a.csv", 7, ALLOCATION_LINES[6], "bad_number"),
        ("a.csv", 8, ALLOCATION_LINES[7], "bad_number"),
        ("b.csv", 2, "North,Forest_Alpha,2010,1", "missing_columns"),
    ]


def test_year_columns_use_first_occurrence_of_each_four_digit_header(spark, tmp_path):
    wide_lines = [
        "region_id,metric_id,landclass,2015,20100,y2020,2010,2015",
        "1,7.0,NA,nan,x,x,2,x",
    ]
    no_year_lines = ["region_id,metric_id,landclass", "1,1,Forest"]
    delivery_table = DeliveryTable(spark, str(tmp_path), PROJECTED_LAYOUT)
    delivery_table.load(
        make_inbox_df(
            spark, ("a", "projected", wide_lines), ("b", "projected", no_year_lines)
        )
    )
    assert collect_sorted_tuples(delivery_table.accepted()) == [
        ("a", 2, None, None, 1, 7, "NA", 2010, 2.0),
        ("a", 2, None, None, 1, 7, "NA", 2015, None),
    ]
    assert delivery_table.rejected().isEmpty()


def test_report_lists_missing_columns_and_line_counts(spark):
    inbox_df = make_inbox_df(
        spark,
        ("mixed", "allocation", ALLOCATION_LINES),
        ("only header", "observed", ["sparse,snow,basin_id,region_id"]),
        ("wrong case", "allocation", ["region,land-allocation,year,Value", "a,b,1,1"]),
        ("bad header", "projected", ['region_id,metric_id,"landclass', "1,1,x"]),
        ("empty header", "projected", ["", "1,1,x", ""]),
        ("other kind", "minutes", ["a", "b"]),
    )
    assert collect_sorted_tuples(report_deliveries(inbox_df)) == [
        ("bad header", "projected", "landclass,metric_id,region_id", 1, 0, 0, 0),
        ("empty header", "projected", "landclass,metric_id,region_id", 1, 0, 0, 0),
        ("mixed", "allocation", "", 6, 2, 2, 2),
        ("only header", "observed", "", 0, 0, 0, 0),
        ("wrong case", "allocation", "Year,value", 1, 0, 0, 0),
    ]


def test_split_preserves_columns_of_each_file(spark, tmp_path):
    header = 'note,2015,landclass,metric_id,"region_id",2010'
    inbox_df = make_inbox_df(
        spark,
        ("o1", "observed", ["region_id,basin_id,snow,sparse", "1,7,1,1", "1,7,oops,1"]),
        ("o2", "observed", ["sparse,snow,basin_id,region_id", "2,NA,7.0,1"]),
        (
            "in/wide.csv",
            "projected",
            [
                header + "\r",
                "kept,1e0,Forest,7,1,NA\r",
                '"a, ""b""",8,"RockIceDesert",7.0,1,NaN\r',
                "unobserved,8,RockIceDesert,9,1,4\r",
                "cut,8\r",
            ],
        ),
        ("bare", "projected", ["region_id,metric_id,landclass,2050"]),
        ("useless", "projected", ["region_id,2050", "1,2"]),
    )
    split_deliveries(inbox_df, "RockIceDesert", ["snow", "sparse"], str(tmp_path))

    header_only_dir, wide_dir = sorted((tmp_path / "split").glob("file_folder=*"))
    assert csv_rows(header_only_dir) == [
        ["region_id", "metric_id", "landclass", "2050"]
    ]
    assert csv_rows(wide_dir) == [
        ["note", "2015", "landclass", "metric_id", "region_id", "2010"],
        ['a, "b"', "6.0", "sparse", "7.0", "1", ""],
        ["unobserved", "", "sparse", "9", "1", ""],
        ['a, "b"', "2.0", "snow", "7.0", "1", ""],
        ["unobserved", "", "snow", "9", "1", ""],
        ["kept", "1e0", "Forest", "7", "1", "NA"],
    ]
    assert len(list(wide_dir.glob("part-*.csv"))) > 2
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert collect_sorted_tuples(rejected_df, "file_name", "line_no", "reason") == [
        ("in/wide.csv", 5, "bad_shape"),
        ("o1", 3, "bad_number"),
        ("useless", 2, "missing_columns"),
    ]


def test_passthrough_lines_are_written_verbatim_without_renaming_files(
    spark, tmp_path, monkeypatch
):
    notes = ["#first", " padded ", '"a, ""b"""', "back\\slash", "", "tab\té"]
    lines = [
        "note,region_id,metric_id,landclass,2010",
        *(f"{note},1,1,Corn,2" for note in notes),
    ]
    monkeypatch.delattr(Location, "change_suffixes")
    split_deliveries(
        make_inbox_df(spark, ("f", "projected", lines)), "Ice", ["snow"], str(tmp_path)
    )
    parts = [
        part.read_text().splitlines()
        for part in sorted(tmp_path.glob("split/*/part-*.csv"))
    ]
    assert {part[0] for part in parts} == {lines[0]}
    assert [line for part in parts for line in part[1:]] == lines[1:]
