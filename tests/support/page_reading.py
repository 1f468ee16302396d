"""Slow but simple reference parser for saved pages: build the full DOM, then scan it row by row."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from pathlib import Path

import pyarrow.parquet as pq

_CELLS = {"td", "th"}
_SECTIONS = {"thead", "tbody", "tfoot"}

# For each table tag, the ancestor elements that stay open when it starts or ends.
_CONTAINERS = {
    "table": set(),
    **dict.fromkeys(_SECTIONS, {"table"}),
    "tr": {"table", *_SECTIONS},
    **dict.fromkeys(_CELLS, {"table", "tr", *_SECTIONS}),
}

TEAM_TABLES = {
    "standard": "expected.html",
    "misc": "expected.html",
    "shooting": "advanced.html",
    "possession": "possession.html",
}


class Element:
    def __init__(self, tag: str, attributes: list[tuple[str, str | None]]):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        self.children: list[Element | str] = []

    def descendants(self, *tags: str) -> Iterator[Element]:
        for child in self.children:
            if isinstance(child, Element):
                if not tags or child.tag in tags:
                    yield child
                yield from child.descendants(*tags)

    def first(self, tag: str) -> Element | None:
        return next(self.descendants(tag), None)

    @property
    def text(self) -> str:
        return "".join(
            c.strip() if isinstance(c, str) else c.text for c in self.children
        )

    @property
    def classes(self) -> list[str]:
        return self.attributes.get("class", "").split()

    @property
    def n_cells(self) -> int:
        return len(list(self.descendants(*_CELLS)))

    @functools.cached_property
    def cells(self) -> dict[str, Element]:
        stat_elements = [e for e in self.descendants() if "data-stat" in e.attributes]
        return {e.attributes["data-stat"]: e for e in reversed(stat_elements)}

    def get(self, name: str) -> str | None:
        return self.cells[name].text if name in self.cells else None

    @property
    def body_rows(self) -> list[Element]:
        body = self.first("tbody")
        return list(body.descendants("tr")) if body else []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", [])]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        if _CONTAINERS.get(tag) and any(e.tag == "table" for e in self.open):
            while self.open[-1].tag not in _CONTAINERS[tag]:
                self.open.pop()
        element = Element(tag, attrs)
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "meta", "input"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self.in_text = False
        for depth in reversed(range(len(self.open))):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag in _CONTAINERS.get(tag, _CONTAINERS):
                return

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        children = self.open[-1].children
        if self.open[-1].tag not in ("script", "style"):
            children.append(children.pop() + data if self.in_text else data)
            self.in_text = True


def parse_tables(html: str) -> dict[str, Element]:
    """Return the first table for each id, in document order."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    tables: dict[str, Element] = {}
    for table in builder.open[0].descendants("table"):
        tables.setdefault(table.attributes.get("id", ""), table)
    return tables


class RowRejectedError(Exception):
    pass


def _parse_integer(text: str | None, reason: str = "overflow") -> int | None:
    if not re.fullmatch(r"[+-]?[0-9]+", text or ""):
        return None
    if not -(2**31) <= int(text) < 2**31:
        raise RowRejectedError(reason)
    return int(text)


def _is_decimal(text: str | None) -> bool:
    return bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text or ""))


def _parse_decimal(text: str | None, reason: str = "overflow") -> Decimal | None:
    if not _is_decimal(text):
        return None
    if abs(Decimal(text)) >= Decimal("999.995"):
        raise RowRejectedError(reason)
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _require(value, reason: str):
    if value is None or value is False:
        raise RowRejectedError(reason)
    return value


def _parse_match_row(row: Element) -> tuple:
    goals = [None, None]
    if "–" in row.get("score"):
        parts = row.get("score").split("–")[:2]
        goals = [
            _require(_parse_integer(part.strip(), "score"), "score") for part in parts
        ]
    xg = [row.get("home_xg"), row.get("away_xg")]
    xg = [_require(_parse_decimal(text, "xg"), "xg") if text else None for text in xg]
    attendance = row.get("attendance") or None
    attendance = attendance and _require(
        _parse_integer(attendance.replace(",", ""), "attendance"), "attendance"
    )
    anchor = (
        row.cells["match_report"].first("a") if "match_report" in row.cells else None
    )
    url = anchor and "https://stats.example" + _require(
        anchor.attributes.get("href"), "link"
    )
    match_date = row.get("date") or None
    try:
        match_date = match_date and date.fromisoformat(
            _require(re.fullmatch(r"\d{4}-\d\d-\d\d", match_date), "date")[0]
        )
    except ValueError:
        raise RowRejectedError("date") from None
    text_fields = ("gameweek", "home_team", "away_team", "venue", "referee")
    matchday, home, away, venue, referee = map(row.get, text_fields)
    limits = (
        (matchday, 50),
        (home, 100),
        (away, 100),
        (venue, 150),
        (referee, 100),
        (url, 500),
    )
    _require(all(len(text or "") <= limit for text, limit in limits), "length")
    _require(home is not None and away is not None and home != away, "teams")
    return (
        matchday,
        match_date,
        home,
        away,
        *goals,
        *xg,
        venue,
        attendance,
        referee,
        url,
    )


def _parse_player_row(row: Element) -> tuple:
    minutes_90s = row.get("minutes_90s")
    leading_fields = (
        "goals",
        "assists",
        "shots",
        "shots_on_target",
        "passes_completed",
        "passes",
    )
    trailing_fields = ("dribbles_completed", "dribbles", "cards_yellow", "cards_red")
    stats = (
        (
            _parse_integer(str(int(float(minutes_90s) * 90)))
            if _is_decimal(minutes_90s)
            else None
        ),
        *(_parse_integer(row.get(name)) for name in leading_fields),
        _parse_decimal(row.get("passes_pct")),
        *(_parse_integer(row.get(name)) for name in trailing_fields),
    )
    texts = tuple(map(row.get, ("team", "player", "position")))
    _require(
        all(len(text or "") <= limit for text, limit in zip(texts, (100, 150, 20))),
        "length",
    )
    return (*texts, *stats)


class Archive:
    """The saved pages in a data directory, parsed into valid and rejected rows for each dataset."""

    def __init__(self, data_dir: str):
        pages = (
            pq.read_table(Path(data_dir, "saved_pages.parquet"))
            .sort_by("page_id")
            .to_pylist()
        )
        for page in pages:
            page["league"] = page["competition_id"], page["season"]
            page["tables"] = parse_tables(page["html"])
        self.pages = pages
        self.leagues = {page["league"] for page in self.pages}
        self.newest = {(page["league"], page["file_name"]): page for page in self.pages}
        self.matches, self.rejected_matches = self._load(
            "matches.html", "schedule", _parse_match_row
        )
        self.players, self.rejected_players = self._load(
            "players.html", "players", _parse_player_row
        )
        self.teams, self.rejected_teams = self._load_teams()

    @staticmethod
    def table(page: dict | None, source: str) -> Element | None:
        tables = page["tables"] if page else {}
        if source == "schedule":
            return next(
                (t for name, t in tables.items() if name.startswith("sched_")), None
            )
        return tables.get(
            "stats_standard" if source == "players" else f"stats_squads_{source}_for"
        )

    def _data_rows(
        self, page: dict | None, source: str
    ) -> Iterator[tuple[int, Element]]:
        table = self.table(page, source)
        name_cell = "player" if source == "players" else "team"
        for position, row in enumerate(table.body_rows if table else [], 1):
            if source == "schedule":
                if (
                    "spacer" not in row.classes
                    and row.n_cells >= 10
                    and row.get("score")
                ):
                    yield position, row
            elif "thead" not in row.classes and row.get(name_cell):
                yield position, row

    def _load(
        self, file_name: str, source: str, parse_row
    ) -> tuple[list[tuple], list[tuple]]:
        valid, rejected = [], []
        for page in (page for page in self.pages if page["file_name"] == file_name):
            for position, row in self._data_rows(page, source):
                lineage = (page["page_id"], position, *page["league"])
                try:
                    valid.append((*lineage, *parse_row(row)))
                except RowRejectedError as error:
                    rejected.append(
                        (*lineage, row.get("score") or row.get("player"), str(error))
                    )
        return valid, rejected

    def _load_teams(self) -> tuple[list[tuple], list[tuple]]:
        valid, rejected = [], []
        for league in self.leagues:
            team_rows = {
                (source, row.get("team")): row
                for source, file_name in TEAM_TABLES.items()
                for _, row in self._data_rows(
                    self.newest.get((league, file_name)), source
                )
            }
            for team in {
                team for source, team in team_rows if source in ("standard", "shooting")
            }:
                standard, misc, shooting, possession = (
                    team_rows.get((s, team), {}) for s in TEAM_TABLES
                )
                try:
                    stats = (
                        _parse_decimal(standard.get("possession")),
                        _parse_integer(shooting.get("shots")),
                        _parse_integer(shooting.get("shots_on_target")),
                        _parse_integer(possession.get("carries_into_final_third")),
                        _parse_integer(misc.get("fouls")),
                        _parse_integer(misc.get("offsides")),
                    )
                    _require(len(team) <= 100, "length")
                    valid.append((*league, team, *stats))
                except RowRejectedError as error:
                    rejected.append((*league, team, str(error)))
        return valid, rejected

    @property
    def newest_usable_schedules(self) -> list[tuple]:
        """Return the match rows from each league season's latest page that has valid rows."""
        latest_page_ids = {row[2:4]: row[0] for row in self.matches}
        return [row for row in self.matches if latest_page_ids[row[2:4]] == row[0]]


read_archive = functools.cache(Archive)
