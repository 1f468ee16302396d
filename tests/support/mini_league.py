"""Five saved pages for a synthetic league that is small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

from tests.support.builders import fixture_row, html_row, html_table

SCHEDULE = [
    fixture_row(
        "&Aacute;guia",
        "2&ndash;0",
        "Boto",
        "2023-04-15",
        home_xg=1.8,
        away_xg=0.4,
        attendance="12,345",
        match_report='<a href="/matches/1">Report</a>',
    ),
    fixture_row("Cervo", "1–1", "Dourado", "2023-04-16", home_xg=1.1, away_xg=0.9),
    fixture_row(
        "Boto", "0–3", "Cervo", "2023-04-19", gameweek=2, home_xg=0.55, away_xg=2.2
    ),
    fixture_row("Dourado", "1–2", "Águia", "2023-04-19", gameweek=2),
    fixture_row(
        "Águia", "0–0", "Cervo", "2023-07-01", gameweek=10, home_xg=0.75, away_xg=0.7
    ),
    fixture_row(
        "Boto", "2–1", "Dourado", "2023-07-03", gameweek=10, home_xg=1.3, away_xg=1.25
    ),
    fixture_row("Ema", "2-1", "Boto", "2023-07-08", gameweek=11),
    fixture_row("Cervo", "", "Águia", "2023-07-09", gameweek=11),
    fixture_row("Boto", "(4) 1–1 (3)", "Águia", "2023-07-15", gameweek=12),
    fixture_row("Boto", "9–0", "Cervo", row_class="spacer"),
    html_row(home_team="Boto", score="9–0", away_team="Cervo"),
    fixture_row(
        "Home", "Score", "Away", "Date", home_xg="xG", away_xg="xG", row_class="thead"
    ),
]

_PLAYER_CELLS = (
    "player team position minutes_90s goals assists shots shots_on_target passes_pct"
)
_PLAYERS = [
    ("Alfa", "Águia", "FW", 2.0, 3, 1, 8, 4, 80.5),
    ("Beta", "Boto", "MF", 0.7, 1, 0, 0, 0, ""),
    ("Beta", "Cervo", "MF", 1.0, 2, 2, 3, 1, 70.0),
    ("Gama", "Dourado", "GK", "x", 0, "", "", "", 60.0),
    ("Delta", "Zebra", "DF", 1.0, 1, 1, 1, 1, 50.0),
]
_STANDARD = [("Águia", 58.5), ("Boto", 40.0), ("Cervo", 51.5), ("Boto", 44.0)]
_SHOOTING = [("Águia", 160, 23), ("Boto", 0, 0), ("Cervo", 30, 12)]
_MISC = [("Águia", 30, 5), ("Boto", 45, 5), ("Cervo", 36, 5), ("Dourado", 50, 9)]


def _build_table_html(table_id: str, cell_names: str, rows: list[tuple]) -> str:
    return html_table(
        table_id, (html_row(**dict(zip(cell_names.split(), row))) for row in rows)
    )


def save_pages(folder: Path) -> str:
    """Write the pages under ``folder`` as competition 24, season 2023."""
    pages = {
        "matches.html": html_table("sched_2023_1", SCHEDULE),
        "players.html": _build_table_html("stats_standard", _PLAYER_CELLS, _PLAYERS),
        "expected.html": _build_table_html(
            "stats_squads_standard_for", "team possession", _STANDARD
        )
        + _build_table_html("stats_squads_misc_for", "team fouls offsides", _MISC),
        "advanced.html": _build_table_html(
            "stats_squads_shooting_for", "team shots shots_on_target", _SHOOTING
        ),
        "possession.html": "<p>Please wait</p>",
    }
    season_dir = folder / "24" / "2023"
    season_dir.mkdir(parents=True)
    for file_name, html in pages.items():
        (season_dir / file_name).write_text(html, "utf-8")
    return str(folder)
