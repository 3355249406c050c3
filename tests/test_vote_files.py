import math

import pytest

from cinetally.jobs.side_tables import Quarantine
from cinetally.sources.vote_files import (
    list_days,
    read_vote_lines,
    read_votes,
    read_votes_leniently,
)
from tests.builders import write_lines
from tests.compare import assert_rows

# Synthetic, deliberately malformed lines mapped to their expected rejection reasons.
MALFORMED_LINE_REASONS = {
    "": "blank",
    "  \t ": "blank",
    "u,m,4.0": "field_count",
    "u,m,4.0,1,": "field_count",
    "u\tm\t4.0\t1": "field_count",
    "u,m,4,5,1": "field_count",
    "u, ,4.0,1": "empty_field",
    'u,m,x,""': "empty_field",
    "user_id,movie_id,rating,ts": "bad_rating",
    "u,m,NaN,1": "bad_rating",
    'u1,m,4"0,7': "bad_rating",
    'u,m,"4,5",1': "bad_rating",
    "u,m,4.0,1.5": "bad_ts",
    "u,m,4.0," + "9" * 22: "bad_ts",
}


def test_list_days_matches_full_directory_name(spark, tmp_path):
    for name in ("20240201", "20240202", "20240203", "_temporary"):
        (tmp_path / name).mkdir()
    write_lines(tmp_path / "20240211", "a file, not a day")

    assert list_days(spark, tmp_path) == ["20240201", "20240202", "20240203"]
    assert list_days(spark, tmp_path, ".*[12]") == ["20240201", "20240202"]
    assert list_days(spark, tmp_path, "(.*)3") == ["20240203"]
    assert list_days(spark, tmp_path, "2024") == []
    with pytest.raises(FileNotFoundError):
        list_days(spark, tmp_path / "missing")


def test_read_votes_parses_valid_lines_from_plain_and_gzip_files(spark, tmp_path):
    root = tmp_path / "my votes [new]"
    write_lines(
        root / "007/partition1/a.csv", " 01 , gäst , 0.5 , -1 ", *MALFORMED_LINE_REASONS
    )
    write_lines(
        root / "007/partition2/b.csv.gz",
        '"u,1","m ""x""","9","5"',
        "u,m,4,2",
        "u,m,4,2",
    )
    write_lines(root / "late {1}+5%/c.csv", "u,m,1e0,3\r")

    assert_rows(
        read_votes(spark, root),
        [
            ("01", "gäst", 0.5, -1, "007"),
            ("u,1", 'm "x"', 9.0, 5, "007"),
            ("u", "m", 4.0, 2, "007"),
            ("u", "m", 4.0, 2, "007"),
            ("u", "m", 1.0, 3, "late {1}+5%"),
        ],
    )
    assert read_votes(spark, root, ["007"]).count() == 4
    assert read_votes(spark, root, []).count() == 0


def test_tsv_parsing_treats_every_tab_as_delimiter(spark, tmp_path):
    lines = [
        " u \t m \t4\t1",
        "\tu\tm\t4\t1",
        "u\tm\t4\t1\t",
        "u,m,4,1",
        "u\tm\t4,5\t1",
    ]
    write_lines(tmp_path / "d/a.tsv", *lines)
    assert_rows(read_votes(spark, tmp_path, separator="\t"), [("u", "m", 4.0, 1, "d")])


def test_lenient_reader_nulls_only_invalid_fields(spark, tmp_path):
    write_lines(
        tmp_path / "d1/p1/a.csv", " u, m, 4.0, 1", "", "  ", "u,m,NaN,1,extra", ",m,x,2"
    )
    write_lines(tmp_path / "d2/p1/b.csv.gz", "no commas", "#u,m,3,4")

    assert_rows(
        read_votes_leniently(spark, tmp_path),
        [
            (" u", " m", 4.0, None, "d1"),
            ("u", "m", math.nan, 1, "d1"),
            (None, "m", None, 2, "d1"),
            ("no commas", None, None, None, "d2"),
            ("#u", "m", 3.0, 4, "d2"),
        ],
    )
    single_file_df = read_votes_leniently(spark, tmp_path, "d2/p1/b.csv.gz")
    assert_rows(single_file_df.select("day_label"), [("d2",), ("d2",)])


def test_unescaped_quote_does_not_corrupt_other_fields(spark, tmp_path):
    write_lines(
        tmp_path / "d/a.csv", 'u1,m,4"0,7', 'u"2,m,4.0,8', 'u3,12" single,4.0,9'
    )
    valid_rows = [('u"2', "m", 4.0, 8, "d"), ("u3", '12" single', 4.0, 9, "d")]
    assert_rows(read_votes(spark, tmp_path), valid_rows)
    assert_rows(
        read_votes_leniently(spark, tmp_path), [("u1", "m", None, 7, "d"), *valid_rows]
    )


def test_both_readers_tolerate_line_with_very_large_field_count(spark, tmp_path):
    write_lines(tmp_path / "d/a.csv", "u,m,1.0,1" + ",x" * 30_000, "v,m,2.0,2")
    assert_rows(read_votes(spark, tmp_path), [("v", "m", 2.0, 2, "d")])
    assert_rows(
        read_votes_leniently(spark, tmp_path),
        [("u", "m", 1.0, 1, "d"), ("v", "m", 2.0, 2, "d")],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    lines = [str(line_no) if line_no % 7 else "" for line_no in range(1, 3_001)]
    write_lines(tmp_path / "d/partition4/a.csv", *lines)
    configure("files.maxPartitionBytes", 2_000)
    expected = [("d", 4, line_no, text) for line_no, text in enumerate(lines, start=1)]
    assert_rows(read_vote_lines(spark, tmp_path), expected)


def test_quarantine_records_location_and_reason_until_day_is_fixed(spark, tmp_path):
    file = tmp_path / "votes/d/partition2/a.csv"
    write_lines(file, "u,m,4.0,1", *MALFORMED_LINE_REASONS)
    quarantine = Quarantine(spark, tmp_path / "quarantine")
    quarantine.check_files(tmp_path / "votes")
    expected = [
        (2, line_no, *rejection, "d")
        for line_no, rejection in enumerate(MALFORMED_LINE_REASONS.items(), 2)
    ]
    assert_rows(quarantine.read(), expected)

    write_lines(file, "u,m,4.0,1")
    quarantine.check_files(tmp_path / "votes")
    assert quarantine.read().isEmpty()
