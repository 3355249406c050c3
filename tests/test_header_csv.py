import pytest

from cinetally.sources.header_csv import read_header_csv
from cinetally.sources.tables import read_lookup
from tests.builders import write_lines
from tests.compare import assert_rows


def test_values_are_unquoted_but_otherwise_unchanged(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv", "id,title", '01,"A ""B"", C"', "", "2, padded\\ ", "3"
    )
    write_lines(
        tmp_path / "more/b.csv.gz",
        "id,title",
        '4,"",extra',
        '5,"[{""n"": ""\\""q\\""""}]"',
    )

    df = read_header_csv(spark, tmp_path)

    assert df.dtypes == [("id", "string"), ("title", "string")]
    titles = {
        "01": 'A "B", C',
        "2": " padded\\ ",
        "3": None,
        "4": None,
        "5": r'[{"n": "\"q\""}]',
    }
    assert_rows(df, titles.items())


def test_any_number_of_extra_fields_is_ignored(spark, tmp_path):
    records = "1,One" + ",x" * 30_000, '2,12" Two' + ',"x"' * 30_000
    path = write_lines(tmp_path / "a.csv", '"id","a, b"', *records)
    df = read_header_csv(spark, path)
    assert df.columns == ["id", "a, b"]
    assert_rows(df, [("1", "One"), ("2", '12" Two')])


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "id,title", "1,One")
    write_lines(tmp_path / "b.csv", "title,id", "Two,2")
    with pytest.raises(Exception, match="header does not conform"):
        read_header_csv(spark, tmp_path).collect()


def test_overwritten_lookup_is_reloaded_even_when_cached(spark, tmp_path):
    path = write_lines(tmp_path / "lookup.csv", "id,title", "1,Old")
    cached_df = read_lookup(spark, path).cache()
    assert_rows(cached_df, [("1", "Old")])

    write_lines(tmp_path / "lookup.csv", "id,title", "1,Newer")
    assert_rows(read_lookup(spark, path), [("1", "Newer")])
    cached_df.unpersist()
