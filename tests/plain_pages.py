"""Reference page parsers that process one page at a time with the standard library's HTML parser."""

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from scrimlake.vocabulary import PLAYER_METRICS, TEAM_METRICS
from tests.plain_rules import integer, clean_text_cell, trim, parse_numeric
from tests.support import read_input_rows


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    parent: "Element | None"
    content: list = field(default_factory=list)

    def is_a(self, tag, *classes):
        return self.tag == tag and set(classes) <= set(self.get("class", "").split())

    def get(self, name, default=None):
        return self.attributes.get(name, default)

    def walk(self):
        for node in self.content:
            yield node
            if isinstance(node, Element):
                yield from node.walk()

    def all(self, tag, *classes):
        return [
            node
            for node in self.walk()
            if isinstance(node, Element) and node.is_a(tag, *classes)
        ]

    def one(self, tag, *classes):
        return next(iter(self.all(tag, *classes)), None)

    @property
    def text(self):
        return trim("".join(node for node in self.walk() if isinstance(node, str)))


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Element("", {}, None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs), self.current)
        self.current.content.append(element)
        if tag not in ("img", "meta"):
            self.current = element

    def handle_endtag(self, tag):
        if self.current.tag == tag:
            self.current = self.current.parent

    def handle_data(self, data):
        self.current.content.append(data)


@cache
def pages(folder, kind):
    """Return (page, root element) for each non-empty HTTP 200 page of the given kind, oldest first."""
    rows = sorted(
        read_input_rows(folder, "site_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    valid_pages = [
        page
        for page in rows
        if page["kind"] == kind and page["http_status"] == 200 and page["html"]
    ]
    return [(page, TreeBuilder(page["html"]).root) for page in valid_pages]


def seasons(folder):
    for page, root in pages(folder, "season_list"):
        handlers = [
            link.get("onclick", "")
            for item in root.all("li", "season-link")
            for link in item.all("a")
        ]
        season_handlers = [
            handler
            for handler in handlers
            if "reloadTR" in handler and handler.count('"') >= 2
        ]
        for position, handler in enumerate(season_handlers):
            yield {
                "page_id": page["page_id"],
                "season_pos": position,
                "season": handler.split('"')[1],
            }


def parse_filter_menus(folder):
    def extract_from_links(table, pattern):
        return [
            match[1]
            for link in table.all("a")
            if (match := re.search(pattern, link.get("href", "")))
        ]

    for page, root in pages(folder, "filter_menu"):
        if len(tables := root.all("table", "region_filter")) >= 3:
            yield {
                "page_id": page["page_id"],
                "seasons": extract_from_links(tables[0], "season-(S[0-9]+)"),
                "splits": extract_from_links(tables[1], "split-([A-Za-z-]+)"),
                "roles": [
                    link.get("role-val")
                    for link in tables[2].all("a")
                    if link.get("role-val", "ALL") != "ALL"
                ],
            }


def player_scope(folder):
    menu = list(parse_filter_menus(folder))[-1]
    return menu["seasons"], menu["splits"]


def team_scope(folder):
    rows = list(seasons(folder))
    latest_page_seasons = [
        row["season"] for row in rows if row["page_id"] == rows[-1]["page_id"]
    ]
    return latest_page_seasons[3:], ["All", "Pre-Season", "Winter", "Spring"]


def _iter_list_rows(folder, kind, table_class, min_cells):
    for page, root in pages(folder, kind):
        table = root.one("table", table_class)
        for row_no, row in enumerate(table.all("tr") if table else []):
            cells = row.all("td")
            if row_no and len(cells) >= min_cells and cells[0].one("a"):
                yield page["url"], {
                    "page_id": page["page_id"],
                    "row_no": row_no,
                }, cells[0].one("a"), cells


def _parse_season_and_split(url):
    def get_path_param(name):
        return next(
            (
                part[len(name) + 1 :]
                for part in url.split("/")
                if part.startswith(f"{name}-")
            ),
            None,
        )

    return {"season": get_path_param("season"), "split": get_path_param("split")}


def players(folder):
    for url, row_key, link, cells in _iter_list_rows(
        folder, "player_list", "playerslist", 24
    ):
        player = {
            "player_name": link.text,
            "link": link.get("href"),
            "country": (cells[1].one("span") or cells[1]).text,
        }
        yield row_key | player | {
            name: cell.text for name, cell in zip(PLAYER_METRICS, cells[2:])
        } | _parse_season_and_split(url)


def typed_player(row):
    strip_chars = {"winrate": " %", "fb_pct": " %", "fb_victim_pct": " %", "kp": "%"}
    text_fields = {
        name: clean_text_cell(row[name])
        for name in ("player_name", "season", "split", "link", "country")
    }
    return text_fields | {
        name: parse_numeric(
            row[name].strip(strip_chars.get(name, "")).replace(":", "", 1), data_type
        )
        for name, data_type in PLAYER_METRICS.items()
    }


def teams(folder):
    for url, row_key, link, cells in _iter_list_rows(
        folder, "team_list", "playerslist", 32
    ):
        metrics = {name: cell.text for name, cell in zip(TEAM_METRICS, cells[3:])}
        yield row_key | {
            "team_name": link.text,
            "region": cells[2].text,
        } | metrics | _parse_season_and_split(url)


def matches(folder):
    for url, row_key, link, cells in _iter_list_rows(
        folder, "match_list", "table_list", 7
    ):
        columns = ("team1", "score", "team2", "match_type", "patch", "match_date")
        row = row_key | {name: cell.text for name, cell in zip(columns, cells[1:])}
        team_pairs = [(cells[1], cells[3]), (cells[3], cells[1])]
        outcomes = [
            (team.text, opponent.text)
            for team, opponent in team_pairs
            if "text_victory" in team.get("class", "")
        ]
        row["winner"], row["loser"] = outcomes[0] if outcomes else (None, None)
        row["match_url"] = link.get("href") and trim(link.get("href")).replace(
            "page-game", "page-summary"
        )
        scores = [integer(part) for part in row["score"].split("-")]
        game_ids = [
            int(digits)
            for digits in re.findall(
                "/game/stats/([0-9]+)/page-summary/", row["match_url"] or ""
            )
        ]
        n_games = (
            (1 if None in scores else sum(scores))
            if game_ids and game_ids[0] < 2**63
            else 0
        )
        yield row | {
            "match_name": link.text,
            "tournament": url.partition("/tournament-matchlist/")[2][:-1],
            "bo": (
                2 * max(scores) - 1 if None not in scores and len(scores) > 1 else None
            ),
            "game_urls": [
                f"https://stats.example/game/stats/{game_ids[0] + offset}/page-game/"
                for offset in range(n_games)
            ],
        }


def _parse_objectives(block):
    rows = [
        row for row in block.all("div", "row") if "min-height" in row.get("style", "")
    ]
    stats = rows[0] if rows else Element("", {}, None)
    labels = {
        "Kills": "kills",
        "Towers": "towers",
        "Dragons": "dragons",
        "Nashor": "barons",
        "Gold": "gold",
    }
    metrics = dict.fromkeys(labels.values())
    for box in stats.all("span", "score-box"):
        alt = box.one("img").get("alt", "") if box.one("img") else ""
        raw_value = box.text.split()[-1] if box.text else None
        for name in [name for label, name in labels.items() if label in alt][:1]:
            metrics[name] = raw_value if name == "gold" else integer(raw_value)
    first_objectives = " ".join(
        icon.get("alt", "") for icon in stats.all("img", "champion_icon_Xlight")
    )
    dragon_types = [icon.get("alt") for icon in stats.all("img", "champion_icon_XS")]
    return metrics | {
        "first_blood": "Blood" in first_objectives,
        "first_tower": "Tower" in first_objectives,
        "dragon_types": dragon_types,
    }


def _parse_draft(block):
    icons_by_label = {
        row.one("div", "col-2").text: [
            icon for cell in row.all("div", "col-10") for icon in cell.all("img")
        ]
        for row in block.all("div", "row")
        if row.one("div", "col-2")
    }
    return {
        name: [
            trim(icon.get("alt", "")) for icon in icons_by_label.get(name.title(), [])
        ]
        for name in ("bans", "picks")
    }


def sides(folder):
    for page, root in pages(folder, "game"):
        blocks = [
            div
            for div in root.all("div", "col-12", "col-sm-6")
            if div.parent.is_a("div", "row", "rowbreak")
        ]
        for block_no, block in enumerate(blocks, 1):
            team_side = "blue" if block.one("div", "blue-line-header") else "red"
            header = block.one("div", f"{team_side}-line-header")
            if header and header.one("a"):
                yield {
                    "page_id": page["page_id"],
                    "block_no": block_no,
                    "game_url": page["url"],
                    "team": header.one("a").text,
                    "team_side": team_side,
                    "game_result": "WIN" if "WIN" in header.text else "LOSS",
                    **_parse_objectives(block),
                    **_parse_draft(block),
                }


def _parse_player_line(cells):
    def find_link(href_part):
        return next(
            (link for link in cells[0].all("a") if href_part in link.get("href", "")),
            None,
        )

    champion = find_link("champion-stats")
    player = find_link("player-stats")
    kda = [integer(part) for part in cells[-2].text.split("/")]
    return {
        "player_name": player and player.text,
        "player_ref": player
        and (player.get("href").strip("/").split("/") + [None] * 2)[2],
        "champion": champion
        and champion.get("title")
        and champion.get("title").replace(" stats", ""),
        **dict(
            zip(
                ("kills", "deaths", "assists"),
                kda if len(kda) == 3 and None not in kda else [0] * 3,
            )
        ),
        "cs": integer((cells[-1].text.split() or [""])[0]) or 0,
    }


def lines(folder):
    for page, root in pages(folder, "game"):
        tables = root.all("table", "playersInfosLine")
        for team_side, table in zip(
            ("blue", "red"), tables if len(tables) >= 2 else []
        ):
            complete_rows = [
                row.all("td") for row in table.all("tr") if len(row.all("td")) >= 4
            ]
            for row_no, cells in enumerate(complete_rows, 1):
                row_key = {
                    "page_id": page["page_id"],
                    "team_side": team_side,
                    "row_no": row_no,
                }
                yield row_key | {"game_url": page["url"]} | _parse_player_line(cells)


def parse_best_ofs(folder):
    for page, root in pages(folder, "match_summary"):
        box = root.one("div", "col-4", "col-sm-2", "text-center")
        heading = box.one("h1").text if box and box.one("h1") else ""
        best_of = integer(heading[2:]) if heading.startswith("BO") else None
        yield {"page_id": page["page_id"], "url": page["url"], "best_of": best_of}
