"""End-to-end CLI tests, from saved pages to the season report, on a hand-verified league."""

from datetime import date
from decimal import Decimal

import pytest

from matchledger import cli
from tests.support import mini_league
from tests.support.compare import assert_same_rows, collect_rows


def decimals(text):
    return tuple(None if value == "-" else Decimal(value) for value in text.split())


@pytest.fixture(scope="module")
def command(spark):
    def run(*argv):
        options = cli.build_parser().parse_args(argv)
        return options.command(spark, options)

    return run


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("layers"))


@pytest.fixture(scope="module")
def results(command, root, tmp_path_factory):
    pages_dir = mini_league.save_pages(tmp_path_factory.mktemp("pages"))
    steps = {
        "ingest": [pages_dir, root],
        "transform": [root],
        "marts": [root],
        "report": [root],
    }
    return {
        name: collect_rows(command(name, *arguments))
        for name, arguments in steps.items()
    }


@pytest.fixture
def sql(command, root, results):
    return lambda query: command("sql", root, query)


def test_raw_layer(results, sql):
    counts = [("matches", 7, 2), ("player_stats", 5, 0), ("advanced_stats", 3, 0)]
    assert_same_rows(results["ingest"], [(24, "2023", *row) for row in counts])
    assert_same_rows(
        sql("SELECT row_pos, reason, cells['home_team'] FROM rejected_matches"),
        [(9, "score", "Boto"), (12, "xg", "Home")],
    )
    assert_same_rows(
        sql("""SELECT home_goals, attendance, referee, match_url
               FROM raw_matches WHERE row_pos IN (1, 7)"""),
        [(2, 12345, "", "https://stats.example/matches/1"), (None, None, "", None)],
    )
    minutes = sql("SELECT minutes_played FROM raw_player_stats")
    assert_same_rows(minutes, [(180,), (62,), (90,), (None,), (90,)])


def test_star_schema(results, sql):
    assert dict(results["transform"]) == {
        "dim_teams": 5,
        "dim_date": 6,
        "dim_players": 5,
        "fact_matches": 6,
        "fact_player_stats": 4,
        "fact_advanced_stats": 3,
    }
    sunday_row = (20230416, date(2023, 4, 16), 16, 4, 2023, 2, 0, "Sunday   ", True)
    assert_same_rows(sql("SELECT * FROM dim_date WHERE day_of_week = 0"), [sunday_row])
    assert_same_rows(
        sql("SELECT shot_accuracy FROM fact_advanced_stats"),
        zip(decimals("14.38 - 40.00")),
    )


def test_marts(results, sql):
    totals = [
        ("team_performance", 4, 16),
        ("win_factors", 12, 4),
        ("player_impact", 4, 6),
    ]
    assert_same_rows(results["marts"], totals)
    assert_same_rows(
        sql("""SELECT team_name, points, goal_diff, win_rate,
                      avg_xg_for, avg_xg_against, avg_possession
               FROM team_performance JOIN dim_teams USING (team_id)"""),
        [
            ("Águia", 7, 3, *decimals("66.67 1.28 0.55 58.50")),
            ("Cervo", 5, 3, *decimals("33.33 1.33 0.73 51.50")),
            ("Boto", 3, -4, *decimals("33.33 0.75 1.75 44.00")),
            ("Dourado", 1, -2, *decimals("0.00 1.08 1.20 -")),
        ],
    )
    assert_same_rows(
        sql("SELECT avg_shot_accuracy, impact_score FROM player_impact"),
        map(decimals, ["50.00 19.05", "- 3.00", "33.33 17.00", "- -"]),
    )


def test_views(sql):
    assert sql("SELECT * FROM match_summary").count() == 6
    assert sql(
        "SELECT * FROM team_season_stats"
    ).isEmpty(), "season totals belong to no match"


def test_report(sql, results):
    one_third_pct = 100 / 3
    assert_same_rows(
        results["report"],
        [
            (
                24,
                "2023",
                6,
                4,
                5,
                13 / 6,
                one_third_pct,
                one_third_pct,
                one_third_pct,
                "Águia",
                7,
            )
        ],
    )
    matchdays = sql("SELECT round_no, avg_goals FROM goals_per_round")
    assert_same_rows(matchdays, [(1, 2.0), (2, 3.0), (10, 1.5)])
    correlations = dict(
        collect_rows(sql("SELECT metric, round(r, 4) FROM rank_correlations"))
    )
    expected = {
        "goal_diff": 0.866,
        "avg_possession": 0.9998,
        "shot_accuracy": -1,
        "offsides": None,
    }
    assert correlations.items() >= expected.items()


def test_report_compares_requested_teams(command, root, sql):
    command("report", root, "--compare", "Águia", "Boto")
    rates = sql("SELECT * FROM cohort_venue_win_rate")
    assert_same_rows(
        rates, [(24, "2023", "Águia", 50.0, 100.0), (24, "2023", "Boto", 50.0, 0.0)]
    )
    assert ("headlines", f"{root}/reports/headlines/load=1") in collect_rows(
        command("unused", root)
    )


def test_season_totals_produce_no_match_level_correlations(command, root, sql):
    command("correlate", root)
    summary_df = sql(
        "SELECT count(calculated_at), sum(sample_size) FROM metric_correlations"
    )
    assert_same_rows(summary_df, [(24, 0)])


def test_builtin_queries_run_against_raw_layer(spark, root, results, tmp_path):
    cli.main(["query", "standings", f"{root}/raw", "--output", f"{tmp_path}/table"])
    standings_df = spark.read.parquet(f"{tmp_path}/table").select("place", "team")
    assert_same_rows(standings_df, enumerate(["Águia", "Cervo", "Boto", "Dourado"], 1))
