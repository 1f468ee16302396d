"""Random edge-case input tables, constrained only by their schemas.

All data, including the malformed markup, is synthetic. Values are drawn from small pools, so
duplicate keys and tied values are common.
"""

from __future__ import annotations

import random

from matchledger import schemas

INT_MAX = 2**31 - 1

LEAGUE_SEASONS = [
    (1, "2021"),
    (1, "2022"),
    (1, ""),
    (-7, "2021"),
    (-7, "21/22 é%"),
    (2**40, "03"),
]
CLUBS = [
    "Águia",
    "Águia",
    "águia ",
    "Boto",
    "Cervo",
    "",
    "Zebra",
    "\U0001f41f",
    "ｚ",
    "Ema",
]
UNMATCHED_TEAM_NAMES = ["Aguia", " BOTO", "Crevo", "Nobody United", "x"]
PLAYERS = ["Alfa", "alfa", "Beta", "", "Gama", "Δέλτα", "Eta"]
POSITIONS = ["FW", "FW", "FW", "FW,MF", "GK", "", ",DF", None]
MATCHDAYS = ["1", "2", "3", "03", "10", "", "Play-off", "1234567890", "4\n", "٣", None]
URLS = [f"https://stats.example/matches/{n}" for n in range(14)] + [""]

NUMBER_TEXTS = [
    *("", "nan", "1,234", "12.0", "81%", "1e2", "1_0", "٣", "1 2", "-", "."),
    *("+4", "-3", "007", "1.", ".5", "0.7", "1.005", "-1.005", "999.994", "999.995"),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9" * 45,
        "0." + "3" * 45,
        "0" * 45 + "1",
    ),
]
SCORES = ["2-1", "2–", "–", "(4) 1–1 (3)", "Abandoned", "", "3 – 1", "1–2–3", "-1–+2"]
DATES = [
    "",
    "2023-02-30",
    "2023-4-5",
    "0000-01-01",
    "2023-04-15x",
    "2024-02-29",
    "1500-01-01",
]
