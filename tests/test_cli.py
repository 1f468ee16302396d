"""Test the CLI commands that update tables. See test_mini_league.py for the build commands."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from matchledger import cli
from matchledger.jobs.catalog import query_warehouse
from tests.support import mini_league
from tests.support.builders import make_arrow_table, match, write_inputs
from tests.support.compare import assert_same_rows


def test_stream_processes_new_landing_files_on_each_run(spark, tmp_path):
    root = str(tmp_path / "layers")
    landing_dir = tmp_path / "landing"
    (landing_dir / "raw_matches").mkdir(parents=True)
    for batch_id, score in enumerate(["1-0", "1-1"]):
        batch = make_arrow_table("raw_matches", [match("A", score, "B", id=batch_id)])
        pq.write_table(batch, landing_dir / "raw_matches" / f"{batch_id}.parquet")
        cli.main(["stream", root, "standings", str(landing_dir)])
    standings_df = query_warehouse(
        spark, root, "SELECT team, points FROM live_standings"
    )
    assert_same_rows(standings_df, [("A", 1), ("B", 1)])


def test_reloaded_pages_can_be_queried(spark, tmp_path, capsys):
    root = str(tmp_path / "layers")
    cli.main(["reload", mini_league.save_pages(tmp_path / "pages"), root])
    cli.main(["sql", root, "SELECT concat(count(*), ' rows') FROM raw_matches"])
    assert "7 rows" in capsys.readouterr().out


def test_refresh_outputs_rebuilt_league_seasons(spark, tmp_path):
    raw_dir = write_inputs(tmp_path / "raw", raw_matches=[match("A", "1-0", "B")])
    output_dir = str(tmp_path / "rebuilt")
    cli.main(
        [
            "refresh",
            str(tmp_path / "layers"),
            "2023-01-01",
            "--raw",
            raw_dir,
            "--output",
            output_dir,
        ]
    )
    assert_same_rows(spark.read.parquet(output_dir), [(1, "2023")])


def test_results_command_runs_full_load_then_applies_corrections(spark, tmp_path):
    root = str(tmp_path / "layers")
    versions = [
        match("A", "1-0", "B"),
        match("A", "1-2", "B", scraped_at=datetime(2024, 2, 1)),
    ]
    for n_versions in (1, 2):
        raw_dir = write_inputs(
            tmp_path / str(n_versions), raw_matches=versions[:n_versions]
        )
        cli.main(["results", root, "2024-01-01", "--raw", raw_dir])
    query = """SELECT action, points_before, points
                  FROM match_results JOIN league_table ON team = home_team"""
    assert_same_rows(query_warehouse(spark, root, query), [("updated", 3, 0)])


def test_train_saves_model_evaluation_metrics(spark, sample, tmp_path):
    cli.main(["train", str(tmp_path), "2021-01-01", "xg", "--raw", sample])
    metrics = query_warehouse(
        spark, str(tmp_path), "SELECT * FROM xg_model_quality"
    ).first()
    assert metrics.rmse < metrics.baseline_rmse


@pytest.mark.parametrize(
    "words", [[], ["query", "nonsense", "data"], ["refresh", "root", "soon"]]
)
def test_invalid_arguments_exit_with_usage(words, capsys):
    with pytest.raises(SystemExit):
        cli.main(words)
    assert "usage: matchledger" in capsys.readouterr().err
