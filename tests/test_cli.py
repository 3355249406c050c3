import json
import logging
import subprocess
import sys
from pathlib import Path

import pytest

import cinetally
from cinetally import cli
from tests.builders import cast, to_csv_line, write_lines
from tests.compare import assert_rows


@pytest.fixture
def command(spark, capsys):
    """Run a CLI command in the test Spark session and return stdout, or stderr for a non-zero status."""

    def run(*args, status=0):
        assert cli.run(spark, cli.build_parser().parse_args(map(str, args))) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run


def test_ratings_job_runs_as_subprocess_and_skips_invalid_runtimes(tmp_path):
    write_lines(
        tmp_path / "votes/d1/a.tsv", "u\t1\t4.0\t1", "u\t2\t5.0\t1", "u\t3\t5.0\t1"
    )
    lookup_path = write_lines(
        tmp_path / "lookup.csv", "id,title,runtime", "1,One,130", "2,,121", "3,X,n/a"
    )
    options = [
        "--votes",
        tmp_path / "votes",
        "--lookup",
        lookup_path,
        "--store",
        tmp_path / "store",
    ]
    args = ["ratings", *options, "--separator", "tab", "--json", "movie_runtime > 120"]

    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "cinetally",
            "--conf",
            "spark.sql.shuffle.partitions=2",
            *args,
        ],
        cwd=Path(cinetally.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )

    assert result.returncode == 0, result.stderr
    assert [movie["movie_id"] for movie in json.loads(result.stdout)] == ["2", "1"]
    assert "ratings job took" in result.stderr


def test_pipeline_steps_run_as_separate_commands(spark, command, tmp_path, caplog):
    caplog.set_level(logging.INFO, "cinetally")
    write_lines(tmp_path / "votes/d1/p1/a.csv", "u,1,4.0,1", "junk")
    write_lines(tmp_path / "votes/d2/p1/a.csv", "v,1,1.0,1")
    write_lines(tmp_path / "live/d3/p1/a.csv", "w,1,5.0,1")
    lookup_path = write_lines(
        tmp_path / "lookup.csv", "id,title,runtime", "1,Stormlight,130"
    )
    store_args = ("--store", tmp_path / "store")
    votes_args = ("--votes", tmp_path / "votes")

    assert "d1" in command(
        "load",
        *store_args,
        *votes_args,
        "--days",
        ".*1",
        "--quarantine",
        tmp_path / "bad",
    )
    assert "nothing" in command(
        "load", *store_args, *votes_args, "--days", ".*1", "--resume"
    )
    command("ingest", *store_args, "--votes", tmp_path / "live")
    assert "d3" in command("days", *store_args)
    command("refresh", *store_args, "--incremental", "--buckets", 2)
    assert "no ratings have been published" in command("query", *store_args, status=2)
    command("publish", *store_args, "--lookup", lookup_path)

    assert "Stormlight" in command("query", *store_args, "lower(movie_title) LIKE 's%'")
    assert "Physical Plan" in command(
        "query", *store_args, "--explain", "--output", tmp_path / "out"
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")), [("1", "Stormlight", "130", 4.5, 2)]
    )
    assert list((tmp_path / "bad").glob("*/day_label=d1/part-*"))
    assert "refresh took" in caplog.text


def test_synced_store_prints_untruncated_results_and_supports_cleanup(
    command, tmp_path
):
    write_lines(
        tmp_path / "votes/d1/a.csv",
        "banned,own,1.0,1",
        *(f"u,{n},4.0,1" for n in range(340)),
    )
    store_args = ("--store", tmp_path / "store")

    assert "d1\tadded\t341" in command(
        "sync", *store_args, "--votes", tmp_path / "votes"
    )
    accounts_path = write_lines(tmp_path / "closed.csv", "user_id", "banned")
    assert command("erase", *store_args, "--accounts", accounts_path) == ""
    assert "d1\tunchanged\t340" in command(
        "sync", *store_args, "--votes", tmp_path / "votes"
    )
    assert command("release", *store_args, "--keep", 1) == ""

    assert len(command("query", *store_args).splitlines()) == 1 + 340
    assert len(command("query", *store_args, "--rows", 7).splitlines()) == 1 + 7


def test_user_errors_are_reported_without_traceback(command, tmp_path):
    store_args = ("--store", tmp_path)
    assert "no folder" in command(
        "load", *store_args, "--votes", tmp_path / "typo", status=2
    )
    assert "does not exist" in command(
        "publish", *store_args, "--lookup", tmp_path / "typo", status=2
    )
    command("publish", *store_args)
    assert json.loads(command("query", *store_args, "--json")) == []
    assert "unusable predicate" in command(
        "query", *store_args, "1=1 UNION SELECT 1", status=2
    )
    assert "already exists" in command(
        "query", *store_args, "--output", tmp_path, status=2
    )


@pytest.mark.parametrize("option", [["--days", "2024("], ["--separator", "comma"]])
def test_rejects_malformed_options_before_spark_starts(capsys, option):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["load", "--store", "s", "--votes", "v", *option])
    assert repr(option[1]) in capsys.readouterr().err


def test_actor_ranking_rules_are_configurable(command, tmp_path):
    films_path = write_lines(tmp_path / "films.csv", "id,budget", "1,500")
    credit_line = to_csv_line(1, "T", cast((7, 6, 1, "Ysolde")), "[]")
    credits_path = write_lines(
        tmp_path / "credits.csv", "movie_id,title,cast,crew", credit_line
    )
    rule_args = ("--min-budget", 500, "--billing-cutoff", 7, "--min-movies", 1)
    assert "Ysolde" in command(
        "actors", "--films", films_path, "--credits", credits_path, *rule_args
    )


def test_built_in_reports_run_by_name(command, odd_tables):
    assert "deduplicated" in command(
        "report", "stage_row_counts", "--tables", odd_tables
    )
