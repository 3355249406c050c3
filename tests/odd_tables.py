"""Small synthetic test tables in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates and key collisions are common.
"""

from __future__ import annotations

import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from cinetally.schemas import DAILY_VOTE_SCHEMA
from tests.builders import (
    CREDITS_SCHEMA,
    LOOKUP_SCHEMA,
    NOTICE_SCHEMA,
    RESENT_SCHEMA,
    make_arrow_table,
    to_csv_line,
)

MARCH_FIRST_EPOCH = 1_709_251_200
DAYS = [
    "20240229",
    "20240301",
    "20240302",
    "20240305",
    "20240315",
    "20240230",
    "007",
    "late [1] 5%+2",
]
# U+FF5E and U+1F3AC sort differently by code point than by UTF-16 code unit.
MOVIE_IDS = [
    "1",
    "01",
    " 1",
    "10",
    "2",
    "",
    "é",
    "～",
    "\U0001f3ac",
    *map(str, range(20, 36)),
]
USER_IDS = ["9400117", "09400117", "", " 7", "7", "gäst", *map(str, range(100, 130))]
RATINGS = [
    0.5,
    1.0,
    2.5,
    3.25,
    4.0,
    4.0,
    4.5,
    5.0,
    5.0,
    -1.0,
    9.0,
    math.nan,
    math.inf,
    None,
]
OFFSETS = [
    0,
    0,
    -1,
    1,
    1_800,
    1_801,
    3_600,
    5_401,
    86_399,
    86_400,
    7 * 86_400,
    8 * 86_400,
]
TIMESTAMPS = [MARCH_FIRST_EPOCH + offset for offset in OFFSETS] + [
    0,
    -1,
    -86_401,
    2**63 - 1,
    -(2**62),
    None,
]
TITLES = ["Sea: II", " sea", "straße", "Śnieg", 'S "x", y\\', "100%_", " ", "", None]
NUMBERS = [
    "120",
    " 130 ",
    "97.0",
    "1.2e2",
    "130 min",
    "NaN",
    "Infinity",
    "150d",
    "0",
    "-5",
    "",
    None,
]
BUDGETS = [
    "999",
    "1000",
    " 5000 ",
    "+7000",
    "3000000000",
    "20000",
    "20000",
    "1,000",
    "12.5",
    "0",
    None,
]
DATES = [
    "1999-12-31",
    "2000-01-01",
    "2023-02-30",
    "1999",
    "1999-1-1",
    " 1999-12-31",
    None,
]
BAD_JSON_ARRAYS = [
    None,
    "",
    "[]",
    "not listed",
    '[{"id": 1, "order": 0}',
    '{"id": 1, "order": 0}',
    "[1] x",
]
BAD_LINES = [
    "",
    "   ",
    "user_id,movie_id,rating,ts",
    "7,1,4.0",
    "7,1,4.0,5,",
    ",1,4.0,5",
    "7,,4.0,5",
    "7,1,NaN,5",
    '7,1,"4,5",5',
    "7,1,4.0,5.5",
    "7,1,4.0," + "9" * 22,
    "7;1;4.0;5",
]

LINE_SCHEMA = "day_label string, file_no bigint, line_no bigint, line_text string"
EDITION_SCHEMA = "edition bigint, movie_id string, movie_title string, movie_runtime string, release_year string"
FILM_SCHEMA = (
    "id string, budget string, release_date string, genres string, production_companies string, "
    "revenue string, vote_count string, runtime string, popularity string, vote_average string, "
    "keywords string, production_countries string, spoken_languages string"
)


def write_edge_case_tables(output_dir: Path, empty: bool = False, seed: int = 1) -> str:
    """Write all tables to ``output_dir`` as Parquet (schema only if ``empty``) and return its path."""
    for name, (schema, rows) in _generate_tables(Random(seed)).items():
        pq.write_table(
            make_arrow_table(schema, [] if empty else rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_tables(rng: Random) -> dict[str, tuple[str, list]]:
    choice = rng.choice
    votes = [(*_generate_vote(rng), choice(DAYS)) for _ in range(3_000)]
    votes += [(*vote[:4], choice(DAYS)) for vote in votes[:300]]
    votes += [
        ("7", "only resent day", 4.0, 1, "20240302"),
        ("7", "1", None, 1, "20240320"),
    ]
    # One day is resent twice, one is resent empty and one is new. Resend 99 has no log entry.
    resend_log = [
        (5, "20240301"),
        (2, "20240301"),
        (3, "20240302"),
        (8, "20240310"),
        (9, DAYS[-1]),
    ]
    resent_votes = [(*vote[:4], 2) for vote in votes[200:] if vote[4] == "20240301"]
    resent_votes += [
        (*_generate_vote(rng), choice([2, 5, 8, 9, 99])) for _ in range(400)
    ]

    def generate_lookup_row() -> tuple:
        return choice(MOVIE_IDS), choice(TITLES), choice(NUMBERS)

    def generate_film_row() -> tuple:
        numbers = [choice(NUMBERS) for _ in range(5)]
        row = (
            choice(MOVIE_IDS),
            choice(BUDGETS),
            choice(DATES),
            _generate_names_json(rng),
            _generate_names_json(rng),
            *numbers,
        )
        return *row, *(
            _generate_coded_items_json(Random(f"{row} {n}")) for n in range(3)
        )

    def generate_credit_lines() -> list[str]:
        records = [to_csv_line(*_generate_credit(rng)) for _ in range(8)]
        return [
            "movie_id,title,cast,crew",
            *records,
            "",
            "new,short",
            "2, a ,b,c,extra",
            "2,last,,",
        ]

    lookup_lines = [
        "id,title,runtime",
        *(to_csv_line(*generate_lookup_row()) for _ in range(30)),
        "",
        "2",
        "10,a,b,c",
    ]
    return {
        "daily_votes": (DAILY_VOTE_SCHEMA, votes),
        "resend_log": (NOTICE_SCHEMA, resend_log),
        "resent_votes": (RESENT_SCHEMA, resent_votes),
        "vote_lines": (LINE_SCHEMA, _generate_lines(rng, ",")),
        "tab_vote_lines": (LINE_SCHEMA, _generate_lines(rng, "\t")),
        "movie_lookup": (LOOKUP_SCHEMA, [generate_lookup_row() for _ in range(30)]),
        "lookup_editions": (
            EDITION_SCHEMA,
            [(choice([-1, 4, 10]), *generate_lookup_row(), "1999") for _ in range(70)],
        ),
        "lookup_lines": (
            "line_no bigint, line_text string",
            list(enumerate(lookup_lines, 1))[::-1],
        ),
        "films": (FILM_SCHEMA, [generate_film_row() for _ in range(50)]),
        "film_credits": (CREDITS_SCHEMA, [_generate_credit(rng) for _ in range(60)]),
        "credit_lines": (
            "file_no bigint, line_no bigint, line_text string",
            [
                (file_no, *line)
                for file_no in (2, 10)
                for line in enumerate(generate_credit_lines(), 1)
            ][::-1],
        ),
    }


def _generate_vote(rng: Random) -> tuple:
    choice = rng.choice
    return (
        choice([*USER_IDS, None]),
        choice([*MOVIE_IDS, None]),
        choice(RATINGS),
        choice(TIMESTAMPS),
    )


def _generate_lines(rng: Random, separator: str) -> list[tuple]:
    def generate_line() -> str:
        if rng.random() < 0.3:
            return rng.choice(BAD_LINES).replace(",", separator)
        template = rng.choice(["{}", "{}", " {} ", '"{}"'])
        return separator.join(template.format(field) for field in _generate_vote(rng))

    line_keys = [
        (day, file_no, line_no)
        for day in DAYS[1:]
        for file_no in (1, 12)
        for line_no in range(1, 40)
    ]
    return [(*key, generate_line()) for key in line_keys] + [
        ("20240323", 1, 1, "only junk")
    ]


def _generate_json_array(
    rng: Random, values_by_field: dict[str, list], length: int
) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(BAD_JSON_ARRAYS)
    entries = [
        {
            name: rng.choice(values)
            for name, values in values_by_field.items()
            if rng.random() < 0.95
        }
        for _ in range(length)
    ]
    non_object_entries = rng.choice([[], [], [], [None], [7, "text"]])
    return json.dumps(entries + non_object_entries, ensure_ascii=rng.random() < 0.5)


def _generate_names_json(rng: Random) -> str | None:
    return _generate_json_array(
        rng, {"name": ["Drama", "drama", "Fable", "Épopée", 5, None]}, 3
    )


def _generate_coded_items_json(rng: Random) -> str | None:
    values = [1, -1, 2**40, 2**63, 1.0, "1", "fr", "FR", None]
    codes = dict.fromkeys(["id", "iso_3166_1", "iso_639_1"], values)
    return _generate_json_array(rng, codes | {"name": ["Drama", "Épopée", 5, None]}, 3)


def _generate_credit(rng: Random) -> tuple:
    actor_ids = [-3, 0, *range(1, 30), "4", 4.5, 2**31, None]
    cast_values = {
        "id": actor_ids,
        "order": [-1, 0, 1, 4, 4, 5, 9, 10, "lead", None],
        "gender": [0] * 30 + [1, 1, 2, 3, "unknown", None],
        "cast_id": [1, [2]],
        "name": ["Al", "al", "Bø", 12, None],
        "character": ['The "One"\\', {"name": "x"}],
        "credit_id": ["a", "B", None],
        "uncredited": [True],
    }
    crew_values = {"id": [1, 2, 3, "1", None], "job": ["Director", "director", 1, None]}
    movie_id = rng.choice([*MOVIE_IDS, "no such film"])
    return (
        movie_id,
        rng.choice(TITLES),
        _generate_json_array(rng, cast_values, 16),
        _generate_json_array(rng, crew_values, 8),
    )
