"""Fuzzed input tables with a high proportion of edge cases.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from small
pools to produce duplicate keys, timestamp ties and data skewed towards a few names.
"""

import json
import random
from html import escape

from scrimlake.vocabulary import PLAYER_METRICS, ROLES, TEAM_METRICS
from tests.support import at

OVERLONG_NAME = "x" * 256
TEAMS = ["Owls"] * 4 + [
    "Newts",
    "Newts",
    "Kites",
    "Kites",
    "Ünder Dogs",
    "owls",
    "Owls ",
    "🦉",
    "～",
    "-",
    "",
    None,
]
PLAYERS = ["Unknown"] * 6 + [
    "Ana",
    "Ana",
    "ana",
    "Bo, II",
    'Cy "C"',
    "Dé별",
    "Eve",
    "Fay",
    "Gil",
    "",
    OVERLONG_NAME,
    None,
]
CHAMPIONS = [
    "Axe",
    "Axe",
    "Bow",
    "Bow",
    "Cog",
    "Dew",
    "Elm",
    "Fog",
    "Gem",
    "axe",
    "É",
    "",
    None,
]
TOURNAMENTS = ["OPEN Ladder"] * 3 + [
    "VKL Spring",
    "Zpx\xa0Cup",
    "VKLA Cup",
    "QEL A/B: C",
    'WNX "Q", Ltd',
    "Lost Cup",
]
SEASONS = [
    "S9",
    "S9",
    "S10",
    "S10",
    "S15",
    "S15",
    "S15",
    "S010",
    "Sx",
    "",
    None,
    "S12345678901",
]
SPLITS = [
    "All",
    "All",
    "All",
    "Spring",
    "Spring",
    "Winter",
    "-",
    None,
    "Midsummer Night",
]
REGIONS = ["EU", "EU", "EU", "NA", "NA", "", "-", None, "Far Far Away"]
DATES = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-05-05",
    "2024-12-31",
    "2025-01-01",
    "2025-03-03",
]
BAD_DATES = ["2023-02-29", "2024-1-1", "2024-01-01T10:00", "TBD", "", None]
SCORES = [
    "2 - 1",
    "0 - 2",
    "1-0",
    "1-1",
    "0 - 0",
    "FF - 1",
    "1 - x",
    "2",
    "-1",
    "-",
    "3-2-1",
    "+1\xa0- 0",
    "",
    None,
]
PATCHES = ["15.2", "15.2", "15.10", "15.02", "9.24", "15.2b", "", None]
EDGE_CASE_CELLS = [
    "-",
    "",
    " - ",
    "tbd",
    "1.0d",
    "12,5",
    "NaN",
    "1e2",
    ".5",
    "5.",
    "+7",
    "3:05",
    "1:2:3",
    "%",
    "1e999",
    "٣",
]
EDGE_CASE_CELLS += [
    "\t8\n",
    "9\xa0",
    "25%",
    "65.2 %",
    "% 4",
    "50%\xa0",
    "2147483648",
    "-2147483648",
    "12.5",
    "1_000",
]
EDGE_CASE_DURATIONS = ["0:00", "105:99", "1000:00", " 31:05", "31:5", "31:05\n", None]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "[]",
    "7",
    "null",
    '"text"',
    "not json",
    '{"name": "Cut',
    "{'name': 'Ana'}",
    '{"name": "A"} x',
]
SITE = "https://stats.example"


def game_url(game_id: int) -> str:
    return f"{SITE}/game/stats/{game_id}/page-game/"


class FuzzRandom(random.Random):
    def one(self, *options):
        return self.choice(options)

    def mostly(self, default, *alternatives, share=0.15):
        return self.choice(alternatives) if self.random() < share else default

    def some(self, pool, max_count):
        return self.choices(pool, k=self.randint(0, max_count))

    def instant(self):
        days = self.one(-400, -8, -1, 0, 0, 0, 6, 7, 20, 21, 28, 29, 400)
        return at(
            days=days,
            minutes=self.one(0, 0, 30, 60, 91, 1439),
            microseconds=self.one(0, 0, 1),
        )

    def figure(self, share):
        return self.mostly(str(self.randint(-2, 9)), *EDGE_CASE_CELLS, share=share)

    def game(self):
        return game_url(self.mostly(self.randint(1, 60), 1, share=0.1))


def generate_fuzzed_tables(seed: int) -> dict[str, list[dict]]:
    dice = FuzzRandom(seed)
    team_rows, player_rows = _games(dice)
    raw_tables = {
        "raw_players": [_make_player(dice) for _ in range(400)],
        "raw_teams": [_make_team(dice) for _ in range(400)],
        "raw_matches": [_make_match(dice) for _ in range(200)],
        "raw_game_teams": team_rows,
        "raw_game_players": player_rows,
    }
    for rows in raw_tables.values():
        dice.shuffle(rows)
        for record_id, row in enumerate(rows, 1):
            row.setdefault("scraped_at", dice.instant())
            row["record_id"] = record_id
        rows += dice.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
    for table, rows in _make_valid_series().items():
        raw_tables[table] += [
            row | {"record_id": row_id, "scraped_at": at()}
            for row_id, row in enumerate(rows, 100_000)
        ]
    objects = _make_objects(dice)
    object_keys = [row["object_key"] for row in objects]
    dataset_names = [
        None,
        "missing",
        *(key.removesuffix(".csv") for key in object_keys if ".csv" in key),
    ]
    pools = {"dataset": dataset_names, "player": PLAYERS}
    requests = [
        {
            f"{field}_{side}": dice.choice(pools[field])
            for side in "ab"
            for field in pools
        }
        for _ in range(300)
    ]
    return raw_tables | {
        "tournament_docs": [
            {"scraped_at": dice.instant(), "body": _make_document(dice)}
            for _ in range(40)
        ],
        "site_pages": [
            _make_fetch(dice, kind)
            for kind in _PAGE_GENERATORS
            for _ in range(60 if kind == "game" else 25)
        ],
        "bucket_files": objects,
        "compare_requests": requests,
    }


def _make_valid_series():
    """Build a match whose games are consistent with its score, a case that fuzzing alone does not produce."""
    urls = [game_url(901), game_url(902)]
    match_result = {
        "team1": "Owls",
        "team2": "Newts",
        "winner": "Owls",
        "score": "2 - 0",
        "bo": 3,
    }
    return {
        "raw_matches": [
            match_result
            | {
                "match_name": "Final",
                "match_date": DATES[0],
                "game_urls": json.dumps(urls),
            }
        ],
        "raw_game_teams": [
            {"game_url": url, "team": "Owls", "game_result": "WIN"} for url in urls
        ],
    }


def _drop_random_fields(dice, fields):
    return {name: value for name, value in fields.items() if dice.random() > 0.02}


def _make_document(dice):
    def make_tournament():
        fields = {
            "trname": dice.mostly(
                dice.choice(TOURNAMENTS[:-1]),
                " VKL Spring\n",
                "-",
                "",
                None,
                OVERLONG_NAME,
                2024,
            ),
            "region": dice.choice(REGIONS),
            "nbgames": dice.mostly(dice.figure(0.3), 12, 1.5, None),
            "avgtime": dice.one(
                "1865", 1865, 60, "59", "-5", "0", " 2400 ", "31:05", "2147483647", None
            ),
            "firstgame": dice.mostly(
                dice.choice(DATES), " 2024-01-01 ", *BAD_DATES, share=0.1
            ),
            "lastgame": dice.mostly(dice.choice(DATES), *BAD_DATES, share=0.1),
        }
        return _drop_random_fields(dice, fields)

    seasons = {
        season or "": [make_tournament() for _ in range(dice.randint(0, 4))]
        for season in dice.some(SEASONS, 3)
    }
    return dice.mostly(
        json.dumps(seasons, indent=dice.one(None, 2)),
        '{"S9": 5}',
        *INVALID_JSON_OBJECTS,
    )


def _make_player(dice):
    fields = {
        "name": dice.mostly(dice.choice(PLAYERS), " Ana\xa0", "-"),
        "link": dice.one("./p/1/", " ./p/2/ ", 'a\\"b": "c', "", None),
        "country": dice.one("Avrenia", "Borvath", "Ørnavik", "-", "", None, "y" * 101),
        **{
            name: dice.mostly(dice.figure(0.04), 7, 12.9, -3.5, 1e22, None, share=0.05)
            for name in PLAYER_METRICS
        },
        "wpm": dice.one("1.5", True, ["1"], {"a": "b"}),
        "season": dice.choice(SEASONS),
        "split": dice.choice(SPLITS),
        "extra": 1,
    }
    return {
        "payload": dice.mostly(
            json.dumps(
                _drop_random_fields(dice, fields), ensure_ascii=dice.one(True, False)
            ),
            *INVALID_JSON_OBJECTS,
        )
    }


def _make_team(dice):
    return {
        "team_name": dice.mostly(dice.choice(TEAMS), OVERLONG_NAME, share=0.02),
        "region": dice.choice(REGIONS),
        **{
            name: dice.mostly(dice.figure(0.01), "-", "", None) for name in TEAM_METRICS
        },
        "game_duration": dice.one("31:05", "1:02:03", " 28:00 ", "-", None),
        "winrate": dice.one("50%", "%6%0", "12.5 %", "7", ""),
        "season": dice.choice(SEASONS),
        "split": dice.choice(SPLITS),
    }


def _make_match(dice):
    teams = [dice.mostly(dice.choice(TEAMS), "Ghosts", share=0.03) for _ in range(2)]
    teams = dice.mostly(teams, ["Isle A", "Isle B"], ["Isle C", "Isle B"], share=0.04)
    urls = [dice.game() for _ in range(dice.randint(0, 3))]
    edge_case_values = [
        urls,
        dice.game(),
        [urls, dice.game(), None, 5, [[dice.game()]], ""],
        {"a": "b"},
        None,
        12,
    ]
    invalid_json = [
        dice.game(),
        "[broken",
        "",
        None,
        f"/game/stats/{2**63}/",
        '["a"] ["b"]',
    ]
    return {
        "match_name": dice.one("A vs B", "A vs B", "B vs C", "a vs b", "É", "", None),
        "tournament": dice.choice(TOURNAMENTS),
        "match_url": dice.one("../game/stats/1/page-summary/", None),
        "team1": teams[0],
        "team2": teams[1],
        "winner": dice.mostly(dice.choice(teams), *TEAMS),
        "loser": dice.choice(teams),
        "score": dice.choice(SCORES),
        "match_type": dice.one("WEEK1", "FINAL", None),
        "patch": dice.choice(PATCHES),
        "match_date": dice.mostly(dice.choice(DATES), *BAD_DATES),
        "bo": dice.one(1, 3, 3, 5, -1, 0, None),
        "game_urls": dice.mostly(
            json.dumps([urls]),
            *map(json.dumps, edge_case_values),
            *invalid_json,
            share=0.35,
        ),
    }


def _games(dice):
    team_rows, player_rows = [], []
    for _ in range(130):
        scrape_metadata = {
            "game_url": dice.mostly(dice.game(), game_url(98), game_url(99), share=0.03)
        }
        scrape_metadata["scraped_at"] = dice.instant()
        game_rng = FuzzRandom(scrape_metadata["game_url"])
        noise_rate = dice.one(0, 0, 0, 0.3)
        for team_side, result in zip(
            ("blue", "red"), game_rng.sample(["WIN", "LOSS"], 2)
        ):
            team_row = {
                "team": dice.mostly(
                    game_rng.choice(TEAMS[:-1]), *TEAMS, share=noise_rate
                ),
                "team_side": dice.mostly(
                    team_side, "blue", "green", None, share=noise_rate
                ),
                "game_result": dice.mostly(
                    result, "WIN", "LOSS", "win", share=noise_rate
                ),
                **{
                    name: dice.mostly(dice.randint(0, 5), None)
                    for name in ("kills", "towers", "dragons", "barons")
                },
                "gold": dice.one("63.5k", "", None),
                "first_blood": dice.one(True, False),
                "first_tower": dice.one(True, False),
                "dragon_types": dice.some(["Ember", "Ember", "Tide", "", None], 4),
                "bans": dice.some(CHAMPIONS, 7),
                "picks": dice.some(CHAMPIONS, 12),
                "game_time": dice.mostly("31:05", *EDGE_CASE_DURATIONS, share=0.4),
            }
            team_rows += [scrape_metadata | team_row] * dice.mostly(
                1, 0, share=noise_rate
            )
            for role in ROLES:
                player_row = {
                    "game_number": dice.randint(0, 499),
                    "player_name": dice.mostly(
                        game_rng.choice(PLAYERS[:-1]), *PLAYERS, share=noise_rate
                    ),
                    "champion": dice.mostly(
                        game_rng.choice(CHAMPIONS[:-1]), *CHAMPIONS, share=noise_rate
                    ),
                    "team_side": dice.mostly(
                        team_side, "red", "green", share=noise_rate
                    ),
                    "player_role": dice.mostly(role, "mid", "Coach", "Top", None),
                    **{
                        name: dice.mostly(1, 0, 0, 5, -1, 2**31 - 1)
                        for name in ("kills", "deaths", "assists", "cs")
                    },
                    **{
                        name: dice.one(0, 900, 12_000, -5, None)
                        for name in ("gold_earned", "damage_dealt", "vision_score")
                    },
                }
                player_rows += [scrape_metadata | player_row] * dice.mostly(
                    1, 0, share=noise_rate
                )
    return team_rows, player_rows


def _make_csv_body(dice):
    def format_cell(cell):
        needs_quotes = any(char in cell for char in ',"\r\n') or dice.random() < 0.05
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    def make_cell(header):
        if header == "Player":
            return dice.mostly(dice.choice(PLAYERS) or "", "NaN", " Ana")
        value = dice.one("1", "-250.126", "3.14159", " 7 ")
        return dice.mostly(
            value, "two\nlines", "a\r\nb", 'a "b", c', *EDGE_CASE_CELLS, share=0.08
        )

    headers = dice.sample(
        [
            "Player",
            "Player",
            "Country",
            "KDA",
            "KDA",
            "GPM",
            "GD15",
            "FB ",
            "FB",
            "a,b",
            "",
        ],
        9,
    )
    rows = [
        [*map(make_cell, headers + ["surplus"])][: dice.mostly(9, 2, 5, 10)]
        for _ in range(dice.randint(0, 9))
    ]
    lines = [
        ",".join(map(format_cell, row)) + dice.mostly("", "\n", share=0.05)
        for row in [headers, *rows]
    ]
    line_ending = dice.one("\n", "\r\n")
    return line_ending.join(lines) + dice.one("", line_ending)


def _make_objects(dice):
    bodies = {f"cup {index}.csv": _make_csv_body(dice) for index in range(14)}
    bodies |= {
        key: _make_csv_body(dice)
        for key in ("old/a.csv.csv", "a.c.csvsv.csv", "loud.CSV", "kept.csv.bak")
    }
    bodies |= {
        "null.csv": None,
        "empty.csv": "",
        "blank.csv": " \n\t\r\n",
        "header.csv": "Player,KDA\n",
    }
    bodies |= {"stray.csv": 'Player,KDA\nA"b,1\n"C"d,2\n"Open,3\nE,4'}
    json_payloads = [
        *INVALID_JSON_OBJECTS,
        "true",
        " {} ",
        '{"a": 1, "a": {"b": 2, "b": 3}, "c": null}',
        "[1, [2, 3], null]",
        "-1.5e3",
    ]
    json_payloads += [
        "1e999",
        "NaN",
        "[1,]",
        "01",
        "1 2",
        "1,2",
        '""',
        '"null"',
        '"[1]"',
    ]
    json_payloads += ["1]", "1,2] x", '"a\tb"', "\xa0[0]\n"]
    bodies |= {
        f"notes/{index}.json": payload for index, payload in enumerate(json_payloads)
    }
    return [{"object_key": key, "body": body} for key, body in bodies.items()]


def _make_tag(dice, name, content="", **attributes):
    quote = dice.one('"', "'")
    attributes_html = "".join(
        f"{dice.one(' ', ' ', '\n  ')}{key.rstrip('_').replace('_', '-')}={quote}{escape(value)}{quote}"
        for key, value in attributes.items()
        if value is not None
    )
    name = dice.mostly(name, name.upper(), share=0.05)
    if content is None:
        return f"<{name}{attributes_html}{dice.one('', '/')}>"
    comment = dice.mostly("", "<!-- <tr><td><a>gone</a></td></tr> -->", share=0.03)
    return f"<{name}{attributes_html}>{comment}{content}</{name}>"


def _make_text(dice, text):
    return dice.mostly("", " ", "&nbsp;", "\n") + dice.mostly("{}", "<b>{}</b>").format(
        escape(text or "")
    )


def _make_link(dice, text, href, **attributes):
    link = _make_tag(
        dice,
        "a",
        _make_text(dice, text),
        href=dice.mostly(href, None, share=0.03),
        **attributes,
    )
    return dice.mostly(link, _make_text(dice, text), share=0.08)


def _make_table(dice, classes, make_cells, headers=("Name",)):
    def make_row():
        cells = [
            cell if cell.lower().startswith("<td") else _make_tag(dice, "td", cell)
            for cell in make_cells()
        ]
        return _make_tag(
            dice,
            "tr",
            "".join(
                dice.mostly(
                    cells, cells[:-1], cells[:1], [], cells + cells[-1:], share=0.2
                )
            ),
        )

    head = _make_tag(
        dice,
        "tr",
        "".join(_make_tag(dice, "th", _make_text(dice, header)) for header in headers),
    )
    body = "".join(make_row() for _ in range(dice.randint(0, 6)))
    content = dice.one(
        head + body, _make_tag(dice, "thead", head) + _make_tag(dice, "tbody", body)
    )
    return dice.mostly(
        _make_tag(dice, "table", content, class_=classes),
        "",
        _make_tag(dice, "table", class_=classes),
        share=0.1,
    )


def _make_list_path(dice):
    path = f"season-{dice.one('S9', 'S10', 'S15', 'S15')}/split-{dice.one('All', 'Spring', 'Summer')}"
    return f"{dice.mostly(path, 'all', 'season-S15')}/tournament-ALL/page-{dice.randint(1, 3)}/"


def _make_season_list(dice):
    handlers = [
        f'reloadTR("{season}")'
        for season in ("S6", "S7", "S8", "S9", "S15", "S10", "S15", "")
    ]
    handlers += dice.some(['reloadtr("S1")', 'reloadTR("open', "reloadTR()", None], 3)

    def make_item(handler):
        link = _make_tag(dice, "a", "x", onclick=handler)
        return _make_tag(
            dice,
            "li",
            link,
            class_=dice.mostly("nav season-link", "season-links", share=0.05),
        )

    items = [
        make_item(handler) for handler in dice.mostly(handlers, [], handlers[::-1])
    ]
    return "/tournament/list/", _make_tag(dice, "ul", "".join(items))


def _make_filter_menu(dice):
    menus = [
        [
            {"href": href}
            for href in (
                "./season-S7/",
                "./season-S8/",
                "./season-ALL/",
                None,
                "season-S9x/season-S1/",
            )
        ]
        + [{"href": f"./season-{season}/"} for season in ("S15", "S10", "S15")],
        [
            {"href": href}
            for href in (
                "./split-All/",
                "split-9/split-Spring2",
                "./split-Pre-Season/",
                "./Split-X/",
            )
        ],
        [{"role_val": role} for role in dice.some(["ALL", "TOP", "all", "", None], 4)],
    ]
    tables = [
        _make_tag(
            dice,
            "table",
            "".join(_make_tag(dice, "a", "x", **link) for link in links),
            class_="region_filter",
        )
        for links in menus
    ]
    return "/players/list/", "".join(dice.mostly(tables, tables[:2], tables + tables))


def _make_player_cells(dice, num_metrics):
    country = dice.one(
        "flag <span> Avrenia</span><span>2</span>",
        "<span></span>x",
        "Tavi &amp; Orro",
        "",
    )
    link = _make_link(dice, dice.choice(PLAYERS), "./p/?a=1&b=2")
    return [
        link,
        country,
        *(_make_text(dice, dice.figure(0.2)) for _ in range(num_metrics)),
    ]


def _make_player_list(dice):
    return f"/players/list/{_make_list_path(dice)}", _make_table(
        dice, "table_list playerslist", lambda: _make_player_cells(dice, 22)
    )


def _make_team_list(dice):
    def make_cells():
        name = _make_link(dice, dice.choice(TEAMS), "./t/")
        region = _make_text(dice, dice.choice(REGIONS))
        return [
            name,
            "S0",
            region,
            *(_make_text(dice, dice.figure(0.01)) for _ in TEAM_METRICS),
        ]

    return f"/teams/list/{_make_list_path(dice)}", _make_table(
        dice, "legal", make_cells
    ) + _make_table(dice, "playerslist", make_cells)


def _make_tournament_players(dice):
    encoded_names = ("Cup%20A", "A%2FB", "A%3AB", "%C3%89lite", "%C3%88lite")
    name = dice.one(*encoded_names, "C++", "100%", "a%3Db", "_x", "..", "n" * 300)
    headers = dice.mostly(
        ["Name", "Country", "FB %", "GD@15", "KDA", "KDA"], ["Name"], []
    )
    table = _make_table(
        dice, "playerslist", lambda: _make_player_cells(dice, 4), headers
    )
    return f"/players/list/season-S15/split-ALL/tournament-{name}/", table


def _make_match_list(dice):
    def make_cells():
        game_id = dice.mostly(dice.randint(50, 70), 2**63 - 1, 2**63, "007", "x")
        href = f" ../game/stats/{game_id}/page-{dice.one('summary', 'game', 'game', 'preview')}/ "
        team1_cell, team2_cell = (
            _make_tag(
                dice,
                "td",
                _make_text(dice, dice.choice(TEAMS)),
                class_=dice.one("a text_victory", "text_defeat", None),
            )
            for _ in range(2)
        )
        texts = (
            "WEEK1",
            dice.choice(PATCHES),
            dice.mostly(dice.choice(DATES), *BAD_DATES),
        )
        link = _make_link(dice, dice.one("A vs B", "New vs Old"), href)
        return [
            link,
            team1_cell,
            _make_text(dice, dice.choice(SCORES)),
            team2_cell,
            *(_make_text(dice, text) for text in texts),
        ]

    return f"/tournament/tournament-matchlist/{dice.choice(TOURNAMENTS)}/", _make_table(
        dice, "table_list", make_cells
    )


def _make_match_summary(dice):
    text = dice.one("BO3", "BO 5", "BO-1", "bo3", "BOx", "BO", "1BO1")
    heading = dice.mostly(_make_tag(dice, "h1", _make_text(dice, text)), "")
    divs = [
        ("col-4 col-sm-5 text-center", "<h1>BO9</h1>"),
        ("text-center col-4 col-sm-2", heading),
    ]
    divs += [("col-4 col-sm-2 text-center", "<h1>BO7</h1>")]
    page = "".join(
        _make_tag(dice, "div", content, class_=classes) for classes, content in divs
    )
    return "/game/stats/1/page-summary/", page


def _make_side_block(dice):
    def make_icons(classes, pool):
        return "".join(
            _make_tag(dice, "img", None, class_=classes, alt=alt)
            for alt in dice.some(pool, 4)
        )

    def make_score_box(label):
        value = dice.one(" 12", "x 3 ", "&nbsp;7", " 56.5k", " -", "")
        return _make_tag(
            dice,
            "span",
            dice.mostly(_make_tag(dice, "img", None, alt=label), "") + value,
            class_="score-box",
        )

    def make_draft_row(label):
        content = _make_tag(
            dice,
            "div",
            make_icons("icon", [" Axe ", "a > b", *CHAMPIONS]),
            class_="col-10",
        )
        return _make_tag(
            dice,
            "div",
            _make_tag(dice, "div", _make_text(dice, label), class_="col-2") + content,
            class_="row",
        )

    def make_header(side):
        content = _make_link(dice, dice.choice(TEAMS), "./t/") + dice.one(
            " - WIN", " - LOSS", " win"
        )
        return _make_tag(dice, "div", content, class_=f"{side}-line-header")

    headers = "".join(
        map(make_header, dice.mostly([dice.one("blue", "red")], [], ["red", "blue"]))
    )
    labels = dice.some(
        [
            "Kills",
            "Towers",
            "Dragons",
            "Nashor",
            "Team Gold",
            "Gold Kills",
            "kills",
            None,
        ],
        8,
    )
    stats = "".join(map(make_score_box, labels)) + make_icons(
        "champion_icon_Xlight", ["First Blood", "First Tower", "blood", None]
    )
    stats += make_icons("champion_icon_XS", ["Ember ", "", None])
    stats_row = _make_tag(
        dice,
        "div",
        stats,
        class_="row",
        style=dice.mostly("min-height:64px", "height:1px", None),
    )
    draft_rows = "".join(map(make_draft_row, dice.some(["Bans", "Picks", "bans"], 4)))
    block = _make_tag(
        dice, "div", headers + stats_row + draft_rows, class_="col-12 col-sm-6"
    )
    return dice.mostly(block, _make_tag(dice, "section", block), share=0.08)


def _make_game_page(dice):
    def make_cells():
        champion = dice.choice(CHAMPIONS)
        title = champion and dice.one(f"{champion} stats", f"{champion} stats stats")
        player_href = dice.one(
            "/players/player-stats/7/", "../players/player-stats/7/", "//player-stats/"
        )
        links = _make_link(dice, "", "../champion-stats/1/", title=title) + _make_link(
            dice, dice.choice(PLAYERS), player_href
        )
        kda = dice.one("3/1/7", " 1 / 0 / -2 ", "3/1", "1/2/3/4", "a/1/2", "")
        creep_scores = ("233 (7.1)", "8", "8\xa0x", "x 8", "1.5", "")
        return [
            links,
            "",
            _make_text(dice, kda),
            _make_text(dice, dice.one(*creep_scores)),
        ]

    sides = "".join(_make_side_block(dice) for _ in range(dice.mostly(2, 0, 1, 3)))
    blocks = _make_tag(dice, "div", sides, class_="row rowbreak")
    tables = "".join(
        _make_table(dice, "playersInfosLine", make_cells)
        for _ in range(dice.mostly(2, 1, 3))
    )
    return game_url(dice.randint(40, 80)).removeprefix(SITE), blocks + tables


_PAGE_GENERATORS = {
    "season_list": _make_season_list,
    "filter_menu": _make_filter_menu,
    "player_list": _make_player_list,
    "team_list": _make_team_list,
    "tournament_players": _make_tournament_players,
    "match_list": _make_match_list,
    "match_summary": _make_match_summary,
    "game": _make_game_page,
}


def _make_fetch(dice, kind):
    path, content = _PAGE_GENERATORS[kind](dice)
    script = "<script>if (1 < 2) document.write('<table class=\"playerslist table_list\">');</script>"
    html = (
        f"<!DOCTYPE html><html><head>{script}</head><body>1 < 2 {content}</body></html>"
    )
    return {
        "fetched_at": dice.instant(),
        "url": SITE + path,
        "kind": kind,
        "http_status": dice.mostly(200, 404, 503, None),
        "html": dice.mostly(html, "", None, "Back soon", share=0.1),
    }
