import datetime

import pytest
from pyspark.sql import functions as F

from cinetally.functions.dates import hour_start, label_day, parse_date
from cinetally.functions.json_lists import decode_objects, get_object_field
from cinetally.functions.numbers import floor_div, parse_decimal, parse_integer
from cinetally.functions.text import (
    clean_field,
    last_number,
    is_full_match,
    split_fields,
)
from tests.builders import frame


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configure, request):
    """Return a helper that checks a column function against {input: expected}, with ANSI mode on and off."""

    def check_cases(column_fn, cases, input_type="string"):
        input_df = frame(
            spark, f"value {input_type}", [(value,) for value in cases]
        ).repartition(1)
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    configure("ansi.enabled", request.param)
    return check_cases


def test_parse_integer_accepts_only_optional_sign_and_digits_within_64_bits(check):
    invalid = ["", "-", "1,000", "12.5", "1e3", "n/a", "1 2", "٣", str(2**63), None]
    cases = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        str(-(2**63)): -(2**63),
        "3000000000": 3_000_000_000,
    }
    check(parse_integer, cases | dict.fromkeys(invalid))


def test_parse_decimal_accepts_only_finite_decimal_or_scientific_notation(check):
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "4,5",
        "97 min",
        "9" * 99_999 + "x",
    ]
    cases = {"3": 3.0, " -.5 ": -0.5, "97.": 97.0, "1.5E-2": 0.015}
    check(parse_decimal, cases | dict.fromkeys(invalid))


def test_floor_div_matches_python_integer_division(check):
    numbers = [0, 1, -1, 86_400, -86_400, -86_401, 2**63 - 1, -(2**63)]
    check(lambda n: floor_div(n, 86_400), {n: n // 86_400 for n in numbers}, "bigint")


def test_hour_start_floors_timestamp_to_hour(check):
    check(
        hour_start, {n: n // 3_600 * 3_600 for n in (0, -1, 3_599, 2**63 - 1)}, "bigint"
    )


def test_date_parsing_requires_valid_date_in_exact_format(check):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        " 2024-02-29",
        "2024-02-29T00",
        "29/02/2024",
        None,
    ]
    check(
        parse_date, {"2024-02-29": datetime.date(2024, 2, 29)} | dict.fromkeys(invalid)
    )
    labels = {"19700102": 1, "19691231": -1}
    check(label_day, labels | dict.fromkeys(["20240230", "202403011", "backfill", ""]))


def test_lines_split_only_outside_quotes(check):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        ' "a, ""b""" , c': ['a, "b"', "c"],
        '" a ",""': [" a ", ""],
        'a,"b,c': ["a", '"b,c'],
        'a"b,12" c,"d"e,f': ['a"b', '12" c', '"d"e', "f"],
        "": [""],
        '"x"' * 50_000: ['x"' * 49_999 + "x"],
    }
    check(lambda line: F.transform(split_fields(line, ","), clean_field), cases)
    check(
        lambda line: split_fields(line, "|"),
        {"a|b": ["a", "b"], '"a|b"|c': ['"a|b"', "c"]},
    )


@pytest.mark.parametrize("separator", ["", ",,", '"', " "])
def test_split_fields_rejects_invalid_separators(spark, separator):
    with pytest.raises(ValueError, match="separator"):
        split_fields(F.col("line"), separator)


def test_is_full_match_rejects_partial_matches(check):
    cases = {"20240305": True, "2024": True, "20240301": False, "120240305": False}
    check(lambda label: is_full_match(label, "2024|202403(0|1)5"), cases)


def test_last_number_extracts_last_digit_sequence_from_filename(check):
    check(
        last_number,
        {"partition3": 3, "ratings.20240301.part12.csv.gz": 12, "notes": None},
    )


def test_json_array_parsing_preserves_valid_fields_and_nulls_invalid_ones(check):
    fields = {"id": "int", "name": "string"}

    def decode(text):
        def to_struct(entry):
            return F.struct(
                [get_object_field(entry, name, dtype) for name, dtype in fields.items()]
            )

        return F.transform(decode_objects(text, fields), to_struct)

    # The malformed arrays are synthetic test data.
    invalid = [
        None,
        "",
        "words",
        '[{"id": 1}',
        '{"id": 1}',
        "[] []",
        "[{'id': 1}]",
        "[]}",
    ]
    invalid += [
        '[{"id":1}]' + suffix
        for suffix in ("} junk ]", ',"x":[]', "]", ",[]", '],"x":[[]')
    ]
    cases = {
        " [] ": [],
        r'[{"id": 1, "name": "Bø \"x\"", "extra": true}]': [(1, 'Bø "x"')],
        '[{"id": "1", "name": "a"}, {"id": 2, "name": 5}]': [(None, "a"), (2, None)],
        '[{"id": 3000000000}, {"id": 1.5, "name": null}]': [(None, None), (None, None)],
        '[7, {"id": 1}, null]': [(None, None), (1, None), (None, None)],
        '[{"id": 4.0}]': [(None, None)],
        r'[{"id": 4.0, "name": "a"}, 7, "{\"id\": 5}", [{"id": 6}]]': [
            (None, "a"),
            *[(None, None)] * 3,
        ],
    }
    check(decode, cases | dict.fromkeys(invalid))
