"""Generate small synthetic input tables that consist mostly of edge cases.

Values are sampled from small pools so that nulls, duplicates, ties and boundary values co-occur.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

# Strings that differ only in case, whitespace or Unicode normalization, or are hard to parse as
# CSV. The last two sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = [
    None,
    "",
    "a",
    "A",
    "a ",
    " a",
    "caf\u00e9",
    "cafe\u0301",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "#note",
    "\uff5e",
    "\U0001f600",
]
NUMBERS = [
    None,
    "",
    "0",
    "1",
    "01",
    "2",
    "3",
    "5",
    "8",
    "13",
    "21",
    "999999999",
    "1000000000",
    "-1",
    "+1",
    " 1",
    "1\n",
    "1.0",
    "1O",
    "n/a",
    "\u0663",
]
CSV_HEADER = (
    "match_id,player_gamertag,player_total_kills,player_total_deaths,did_win,team_id"
)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    base_tables = {
        "actor_films": _generate_film_credits(rng),
        "web_events": _generate_web_events(rng),
        "devices": _generate_rows(rng, 30, [None, *range(14)], TEXTS, [None, 1, 2]),
        "game_details": _generate_box_scores(rng),
        **_generate_arena_tables(rng),
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 8)
        for name, rows in base_tables.items()
    }
    medal_names = [
        "Killing Spree",
        "Killing Spree",
        "killing spree",
        "Killing Spree ",
        None,
    ]
    return tables | {
        "medals": [
            (str(n), name, rng.choice(TEXTS)) for n, name in enumerate(medal_names, 8)
        ],
        "maps": [(f"map{n}", rng.choice(TEXTS), rng.choice(TEXTS)) for n in range(7)],
        "match_detail_lines": _generate_csv_lines(rng),
    }


def _generate_rows(rng: Random, count: int, *pools) -> list[tuple]:
    return [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]


def _generate_film_credits(rng: Random) -> list[tuple]:
    return _generate_rows(
        rng,
        260,
        TEXTS * 3 + [f"actor {n}" for n in range(50)],
        [
            None,
            0,
            1969,
            1970,
            2016,
            2018,
            2019,
            2019,
            2020,
            2020,
            2020,
            2021,
            2021,
            2022,
            9999,
        ],
        TEXTS,
        [None, -1, 0, 1, 2_000_000_000],
        [None, None, None, None, 1.0, 5.9, 6.0, 7.0, 7.9, 8.0, 8.1, 10.0],
        [None, "", *(f"film {n}" for n in range(170))],
        [date(2019, 1, 1), date(2020, 12, 31), date(2020, 12, 31), date(2021, 1, 1)],
    )


def _generate_web_events(rng: Random) -> list[tuple]:
    # On the last day, 02:30 falls in the DST gap of the test time zone.
    days = [
        datetime(2022, 12, 27) + timedelta(days=n)
        for n in [*range(12), *range(22, 42), 75]
    ]
    microsecond = timedelta(microseconds=1)
    half_hour = timedelta(minutes=30)
    day = timedelta(days=1)
    times = [
        0 * microsecond,
        half_hour,
        2 * half_hour + microsecond,
        3 * half_hour,
        5 * half_hour,
        day - microsecond,
    ]
    delays = [
        microsecond,
        microsecond,
        microsecond,
        -3 * day,
        day,
        day + microsecond,
        6 * day,
    ]
    hosts = [None, "", "a", "A", "a ", "\uff5e", "\U0001f600"]
    sampled_rows = [
        *_generate_rows(
            rng, 500, [None, 1, 1, 2], [None, 0, 0, 1], hosts, days, times, delays
        ),
        *_generate_rows(
            rng, 80, range(-3, 40), [None, *range(2, 70)], hosts, days, times, delays
        ),
        *_generate_rows(
            rng, 60, range(40, 70), [None], ["a"], days[20:21], times, delays
        ),
        *((70, 99, "steady", start, microsecond, microsecond) for start in days[:8]),
    ]
    return [
        (
            user,
            device,
            host,
            start + time,
            *rng.sample(TEXTS[:3], 2),
            start + time + delay,
        )
        for user, device, host, start, time, delay in sampled_rows
    ]


def _generate_box_scores(rng: Random) -> list[tuple]:
    new_year = datetime(2022, 1, 1)
    stat_values = [None, 0, 2, 2_000_000_000]
    return _generate_rows(
        rng,
        200,
        [None, *range(25)],
        [None, 3, *[1, 2] * 8],
        [None, *range(5)],
        [None, 2019, 2021, 2022, 2023],
        TEXTS,
        [None, "", "G", "F", "C", "g", "G ", "G-F"],
        *[stat_values] * 4,
        TEXTS,
        [new_year - timedelta(microseconds=1), new_year, new_year + timedelta(days=9)],
    )


def _generate_arena_tables(rng: Random) -> dict[str, list[tuple]]:
    match_ids = [None, "", *(f"match {n}" for n in range(24))]
    days = [None, "", "2023-01-30", "2023-01-31", "2023-02-01", "soon"]
    map_ids = [None, "unlisted", *(f"map{n}" for n in range(6))]
    winners = _generate_rows(
        rng, 60, match_ids[:-2], TEXTS, NUMBERS, NUMBERS, ["1", "1", "0"], ["0"]
    )
    losers = _generate_rows(
        rng, 60, match_ids[:-2], TEXTS, NUMBERS, NUMBERS, ["0", "01", None], ["1"]
    )
    inconsistent_rows = _generate_rows(
        rng, 12, match_ids, TEXTS, NUMBERS, NUMBERS, ["1", "true", ""], [None, "1", ""]
    )
    medal_ids = [None, "unlisted", "8", "9", "10", "11", "12"]
    return {
        "arena_matches": _generate_rows(
            rng, 40, match_ids, map_ids, TEXTS[:5], TEXTS, TEXTS, days
        )
        + [()],
        "match_details": winners + losers + inconsistent_rows,
        "medals_matches_players": _generate_rows(
            rng, 400, match_ids[:-4], TEXTS[:4], medal_ids, NUMBERS
        ),
    }


def _generate_csv_lines(rng: Random) -> list[tuple]:
    """Generate raw CSV lines, many of them deliberately malformed."""

    def format_field(text: str | None) -> str:
        text = text or ""
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.7 else text

    numbers = NUMBERS + ["4"] * 30
    rows = _generate_rows(
        rng,
        90,
        ["", "match 1", "match 2", "new"],
        TEXTS,
        numbers,
        numbers,
        NUMBERS[:5],
        TEXTS,
    )
    lines = [",".join(map(format_field, row)) for row in rows] + [
        "",
        " ",
        ",,,,,",
        CSV_HEADER,
        CSV_HEADER.upper(),
        ",".join(map(format_field, CSV_HEADER.split(","))),
        "m,p,1,1,1",
        "m,p,1,1,1,0,",
        "m;p;1;1;1;0",
        'm,"p,1,1,1,0',
        'm,"p"x,1,1,1,0',
        'm, "p",1,1,1,0',
        'm,p,1,1,1,"0"\n',
        'm,"' + '""x,' * 5_000 + '",1,1,1,0',
    ]
    return [
        (rng.choice(TEXTS[-2:]), line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]
