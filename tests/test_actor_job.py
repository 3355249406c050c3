import pytest

from cinetally.jobs.actors import CreditsTable, top_actors_from_files
from cinetally.operators import actors
from cinetally.operators.credits import RankingRules, get_eligible_credits
from cinetally.operators.films import get_film_budgets
from tests.builders import CREDITS_SCHEMA, cast, to_csv_line, frame, write_lines
from tests.compare import assert_rows


def eligible(spark, films):
    """Return eligible credits for ``(budget string, cast JSON)`` tuples, assigning film IDs from 0."""
    film_rows = [(str(n), budget) for n, (budget, _) in enumerate(films)]
    credit_rows = [(str(n), "", cast_json) for n, (_, cast_json) in enumerate(films)]
    budgets_df = get_film_budgets(frame(spark, "id string, budget string", film_rows))
    return get_eligible_credits(frame(spark, CREDITS_SCHEMA, credit_rows), budgets_df)


def test_budget_and_billing_order_threshold_boundaries(spark):
    films = [
        (budget, cast((1, 4), (2, 5), (3, None)))
        for budget in ("999", "1000", "n/a", "3000000000")
    ]
    assert_rows(
        eligible(spark, films).select("id", "budget"), [(1, 1000), (1, 3_000_000_000)]
    )


def test_deduplicates_credits_by_actor_and_film(spark):
    cast_json = cast(
        (1, 3, 2), (1, 2, 0), (1, None, 2), (1, 2, 1), (1, 2, None), (None, 0, 2)
    )
    eligible_df = eligible(spark, [("1000", cast_json)])
    assert_rows(eligible_df.select("id", "billing_order", "gender"), [(1, 2, 1)])


def test_name_and_gender_come_from_eligible_credits_only(spark):
    films = [
        ("1000", cast((1, 0, 0, "Bo"))),
        ("3000", cast((1, 0, 1, "Al"))),
        ("7", cast((1, 0, 2, "A"))),
    ]
    assert_rows(
        actors.compute_budget_stats(eligible(spark, films)), [(1, "Al", 2000.0, 2, 1)]
    )


def test_trimmed_geomean_drops_one_min_and_one_max_despite_ties(spark):
    films = [
        (str(budget), cast((1, 0, 1))) for budget in (1000, 1000, 8000, 27_000, 27_000)
    ]
    ranked_df = actors.top_actors_by_trimmed_geomean(eligible(spark, films))
    assert_rows(ranked_df, [(1, 1, 1, 6000.0, 5)])
    with pytest.raises(ValueError, match="three"):
        actors.top_actors_by_trimmed_geomean(ranked_df, RankingRules(min_movies=2))


def test_unknown_gender_check_requires_budget_strictly_below_rank_cutoff(spark):
    films = [("2000", cast((1, 0, 0), (2, 0, 1))), ("2001", cast((3, 0, 2)))]
    checks_df = actors.check_unknown_gender(
        eligible(spark, films), RankingRules(min_movies=1, places=1)
    )
    assert_rows(checks_df, [(1, 2000.0, 2000.0, False), (2, 2001.0, 2000.0, True)])


def test_job_ranks_actors_per_gender_code_and_breaks_ties_by_id(spark, tmp_path):
    shared_cast = [
        (actor_id, 0, 1, f'A "{actor_id}", B') for actor_id in range(11, 0, -1)
    ] + [(20, 1, 0), (30, 1, 3)]
    casts = [cast(*shared_cast, (40, 0, 2))] * 4 + [
        cast(*shared_cast),
        cast((11, 0, 1)),
        "[{cut off",
    ]
    budgets = [1000] * 5 + [7000, "n/a"]
    films_path = write_lines(
        tmp_path / "films.csv",
        "budget,id",
        *(f"{b},{n}" for n, b in enumerate(budgets)),
    )
    credit_lines = (
        to_csv_line(n, "T", cast_json, "[]") for n, cast_json in enumerate(casts)
    )
    credits_path = write_lines(
        tmp_path / "credits.csv", "movie_id,title,cast,crew", *credit_lines
    )

    rows = top_actors_from_files(spark, films_path, credits_path).collect()

    assert [row.id for row in rows] == [20, 11, *range(1, 10)]
    assert rows[1] == (11, 'A "11", B', 2000.0, 6, 1, 1)


def test_upsert_replaces_all_rows_for_film_with_latest_record(spark, tmp_path):
    header = "movie_id,title,cast,crew"
    write_lines(
        tmp_path / "new/credits9.csv",
        header,
        "1,nine,[],[]",
        "3,new,[],[]",
        ",no id,[],[]",
    )
    write_lines(tmp_path / "new/credits10.csv.gz", header, "1,ten,[],[]", "1,last")
    existing_rows = [("1", "a", "[]", "[]"), ("1", "b", "[]", "[]")] + [
        ("2", "twice", None, None)
    ] * 2
    table = CreditsTable(spark, tmp_path / "credits")
    table.load(frame(spark, CREDITS_SCHEMA, existing_rows))

    table.merge_files(tmp_path / "new")
    merged_df = table.read()
    table.merge_files(tmp_path / "new")
    (tmp_path / "nothing arrived").mkdir()
    table.merge_files(tmp_path / "nothing arrived")

    expected = [
        ("1", "last", None, None, "updated"),
        ("3", "new", "[]", "[]", "inserted"),
    ]
    assert_rows(merged_df, expected + [("2", "twice", None, None, "unchanged")] * 2)
    assert_rows(table.read().drop("merge_action"), merged_df.drop("merge_action"))


def test_merge_reads_only_new_files_and_writes_only_affected_films(spark, tmp_path):
    header = "movie_id,title,cast,crew"
    table = CreditsTable(spark, tmp_path / "credits")
    table.load(frame(spark, CREDITS_SCHEMA, [(str(n), "stored") for n in range(4)]))
    write_lines(tmp_path / "new/credits5.csv", header, "1,five", "2,five")
    table.merge_files(tmp_path / "new")
    existing_files = set(tmp_path.rglob("part-*"))

    write_lines(tmp_path / "new/credits4.csv", header, "2,late", "3,late")
    assert table.merge_files(tmp_path / "new") == ["credits4.csv"]

    (written_file,) = set(tmp_path.rglob("part-*")) - existing_files
    assert_rows(spark.read.parquet(str(written_file)).select("movie_id"), [("3",)])
    assert_rows(
        table.read().select("movie_id", "title"),
        zip("0123", ["stored", "five", "five", "late"]),
    )
