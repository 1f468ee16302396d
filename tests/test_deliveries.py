"""Test ingestion of pages that arrive in arbitrary batches and order. All pages are synthetic."""

from matchledger import schemas
from matchledger.jobs import raw_layer
from matchledger.operators.current import get_current_matches
from matchledger.sources.tables import Table
from tests.support.builders import (
    fixture_row,
    make_df,
    html_row,
    html_table,
    match,
    schedule_page,
)
from tests.support.compare import assert_same_rows, collect_rows


def make_team_page(page_id, file_name, table, team="A", **cells):
    html = html_table(f"stats_squads_{table}_for", [html_row(team=team, **cells)])
    return {"page_id": page_id, "file_name": file_name, "html": html}


def test_team_rows_merge_latest_page_per_file_across_loads(spark, tmp_path):
    def load(*pages):
        raw_layer.write_raw(
            raw_layer.ADVANCED_STATS, make_df(spark, "saved_pages", pages), tmp_path
        )
        stored_df = Table(spark, tmp_path, schemas.RAW_ADVANCED_STATS).read()
        return collect_rows(stored_df.selectExpr("team", "int(possession)", "shots"))

    superseded = make_team_page(1, "advanced.html", "shooting", shots=1)
    possession = make_team_page(10, "expected.html", "standard", possession=40)
    shooting = make_team_page(2, "advanced.html", "shooting", shots=100)
    assert load(superseded, possession, shooting) == [("A", 40, 100)]
    assert load(make_team_page(5, "advanced.html", "shooting", shots=200)) == [
        ("A", 40, 200)
    ]
    assert load(make_team_page(3, "advanced.html", "shooting", shots=3)) == [
        ("A", 40, 200)
    ]
    assert load(make_team_page(11, "expected.html", "broken")) == [("A", None, 200)]
    assert load(make_team_page(6, "advanced.html", "broken")) == []
    parsed_page_ids = (
        Table(spark, tmp_path, schemas.TEAM_PAGE_ROWS).read().select("page_id")
    )
    assert_same_rows(parsed_page_ids, [(2,), (5,), (10,)])


def test_late_arriving_older_page_does_not_revert_corrections(spark, tmp_path):
    def load(page_id, score):
        rows = [fixture_row(home, score, "Z", "2023-04-01") for home in "AB"]
        pages = make_df(spark, "saved_pages", [schedule_page(page_id, *rows)])
        return raw_layer.write_raw(raw_layer.MATCHES, pages, tmp_path).saved

    table = Table(spark, tmp_path, schemas.RAW_MATCHES)
    load(9, "2–0")
    table.append(
        make_df(spark, "raw_matches", [match("B", "5-0", "Z")]), number_by=["id"]
    )
    assert load(3, "0–1") == 2 and table.read().count() == 5
    current_df = get_current_matches(table.read()).select("home_team", "home_goals")
    assert_same_rows(current_df, [("A", 2), ("B", 5)])
