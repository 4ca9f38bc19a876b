import csv
from datetime import date

import pytest
from daybook.sources.csv import read_csv, write_csv
from tests.helpers import to_multiset, collect_multiset

# Synthetic test data; the unparseable dates are intentional.
BOOKINGS_CSV = """id,id_passenger,date_created,date_close
2,A,2021-07-01 10:05:01,
1,A,2021-07-01 10:00:00,2021-07-01 10:01:00
3," A",2021-07-01 10:00:00,
4,"",2021-07-01 10:00:00,
5,A,n/a,
"""
PASSENGERS_CSV = """id,date_registered,country_code
1,2021-07-15 08:00:00,DE
2,2021-04-17 00:00:00,DE
3,2021-04-16 23:59:59,DE
4,2021-07-01 12:00:00,de
5,2021-07-01 12:00:00,
6,2021-08-01 00:00:00,FR
7,,ES
8,junk,ES
"""
EXPECTED_SESSIONS = [
    line.split(",") for line in ("1,A,A_0", "2,A,A_1", "3, A, A_0", "4,,0", "5,A,")
]
EXPECTED_COUNTS = [("DE", "2"), ("de", "1"), ("OTHER", "1"), ("FR", "1")]
AS_OF = date(2021, 7, 15)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "bookings.csv").write_text(BOOKINGS_CSV)
    (tmp_path / "passengers.csv").write_text(PASSENGERS_CSV)
    return tmp_path


def read_csv_records(output_dir, expected_header):
    """Read a directory's CSV files in name order with Python's csv module, checking each header."""
    records = []
    for path in sorted(output_dir.glob("*.csv")):
        header, *rows = csv.reader(path.read_text().splitlines())
        assert header == expected_header.split(",")
        records += rows
    return records


@pytest.mark.parametrize(
    "breaks", [[], ["a\rb"], ["a\nb", "a\r\nb", '"\n,""\n"', "\n"]]
)
def test_csv_round_trip_preserves_arbitrary_strings(spark, frame, tmp_path, breaks):
    values = [
        " a ",
        " ",
        *breaks,
        "\0",
        '"',
        'a"b',
        "a\\",
        "#x",
        ",",
        "\t",
        "null",
        "é",
        None,
    ]
    rows = [
        (value, str(index), value)
        for index, value in enumerate([*values, "x" * 30_000])
    ]
    write_csv(frame("a string, place string, b string", rows), f"{tmp_path}/out")
    assert collect_multiset(
        read_csv(spark, f"{tmp_path}/out", multiline=bool(breaks))
    ) == to_multiset(rows)


@pytest.mark.parametrize(
    "last_value, is_split", [('say ""hi""', True), ("two\nlines", False)]
)
def test_large_file_is_split_unless_multiline(spark, tmp_path, last_value, is_split):
    filler = f"1,{'x' * 997}\n" * 10_000
    (tmp_path / "large.csv").write_text(f'a,b\n{filler}2,"{last_value}"\n')
    df = read_csv(spark, f"{tmp_path}/large.csv", multiline=not is_split)
    assert (df.rdd.getNumPartitions() > 1) == is_split
    assert df.count() == 10_001
    assert df.where("a = '2'").first().b == last_value.replace('""', '"')


# Intentionally malformed files: (content, expected record count, has a bad quote).
MALFORMED_CSV_CASES = {
    "stray quote": ('1,a"b,"2021-01-01 00:00:00,\n' + "2,b,,x\n" * 99, 100, True),
    "unclosed quote": ('1,a,,"x\n' + "2,b,,x\n" * 99, 100, True),
    "line of spaces": ("2,b,,x\n   \n2,b,,x\n", 2, False),
    "mixed line ends": ("2,b,,x\r\n2,b,,x\n", 2, False),
}


@pytest.mark.parametrize("damage", MALFORMED_CSV_CASES)
def test_malformed_file_records_are_preserved_regardless_of_other_files(
    spark, tmp_path, damage
):
    content, expected_count, has_bad_quote = MALFORMED_CSV_CASES[damage]
    (tmp_path / "damaged.csv").write_bytes(f"id,b,c,d\n{content}".encode())
    baseline = collect_multiset(read_csv(spark, str(tmp_path)))
    assert (
        baseline.total() == expected_count
        and baseline["2", "b", None, "x"] == expected_count - has_bad_quote
    )

    (tmp_path / "large.csv").write_text("id,b,c,d\n" + f"0,,,{'x' * 995}\n" * 9_000)
    assert (
        collect_multiset(read_csv(spark, str(tmp_path)).where("id != '0'")) == baseline
    )
    if has_bad_quote:
        with pytest.raises(
            ValueError, match="damaged.csv has a stray or unclosed quote"
        ):
            read_csv(spark, str(tmp_path), multiline=True)
