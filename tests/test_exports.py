import csv
import io
import re
from pathlib import Path
from urllib.parse import quote, unquote

from scrimlake.crawl.worklists import tournament_keyword_filter
from scrimlake.datasets.cells import dataset_records
from scrimlake.datasets.objects import dataset_catalogue, dataset_lookup
from scrimlake.datasets.profiles import (
    dataset_player_names,
    player_compare,
    player_detail,
    player_radar,
)
from scrimlake.plans.dashboards import bi_report_refresh
from scrimlake.plans.exports import (
    players_csv_export,
    tournament_csv_export,
    tournament_csv_folder,
)
from scrimlake.plans.publish import player_pages_publish
from scrimlake.sources.store import Store
from tests import plain_pages
from tests.support import (
    assert_same_rows,
    list_table_files,
    read_input_rows,
    run_reference_sql,
    tuples,
    write_inputs,
)


def expected_tournament_tables(folder):
    """Return the expected header and rows of each tournament CSV, keyed by file name."""

    def clean_text(element):
        return "".join(
            char
            for char in element.text
            if char.isalnum() or char.isspace() or char in "_."
        )

    latest_html_tables = {}
    for page, root in plain_pages.pages(folder, "tournament_players"):
        name = unquote(page["url"].partition("/tournament-")[2][:-1])
        latest_html_tables[re.sub(r'[\\/*?:"<>|]', "_", name) + ".csv"] = root.one(
            "table", "playerslist"
        )
    tables = {}
    for file_name, table in latest_html_tables.items():
        header_row, *data_rows = (table and table.all("tr")) or [None]
        if players := [
            cells for row in data_rows if (cells := row.all("td")) and cells[0].one("a")
        ]:
            header = ["Player", *map(clean_text, header_row.all("th")[1:])]
            rows = [
                [cells[0].one("a").text, *map(clean_text, cells[1:])]
                for cells in players
            ]
            tables[file_name] = [
                header,
                *((row + [""] * len(header))[: len(header)] for row in rows),
            ]
    return tables


def read_csv_folder(folder):
    (path,) = Path(folder).glob("part-*")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_tournament_export_writes_cleaned_tables(spark, input_dir, warehouse):
    tables = expected_tournament_tables(input_dir)
    expected = [
        {
            "file_name": file_name,
            "row_no": row_no,
            "column_no": column_no,
            "header": column_name,
            "cell_text": text,
        }
        for file_name, (header, *rows) in tables.items()
        for row_no, row in enumerate(rows, 1)
        for column_no, (column_name, text) in enumerate(zip(header, row), 1)
    ]
    assert_same_rows(tournament_csv_export(spark, input_dir, warehouse), expected)
    store = Store(spark, warehouse)
    assert {
        name: read_csv_folder(tournament_csv_folder(store, name)) for name in tables
    } == tables
    assert len(list(Path(store.paths("tournament_csv")[0]).glob("*/part-*"))) == len(
        tables
    )


def test_rerun_overwrites_tournament_file(spark, tmp_path, warehouse):
    for player in ("Ana", "Bo"):
        html = f"<table class='playerslist'><tr><th>Name</th></tr><tr><td><a>{player}</a></td></tr></table>"
        page = {
            "kind": "tournament_players",
            "url": "/split-ALL/tournament-Cup/",
            "html": html,
        }
        tournament_csv_export(
            spark, write_inputs(tmp_path, site_pages=[page]), warehouse
        )
        assert read_csv_folder(
            tournament_csv_folder(Store(spark, warehouse), "Cup.csv")
        ) == [["Player"], [player]]


def make_tournament_page(tournament, player, kda):
    html = f"<table class='playerslist'><tr><th>Name<th>KDA<tr><td><a>{player}</a><td>{kda}</table>"
    return {
        "kind": "tournament_players",
        "url": f"/split-ALL/tournament-{quote(tournament)}/",
        "html": html,
    }


def test_player_pages_read_exported_files(spark, tmp_path, warehouse):
    pages = [
        make_tournament_page("Élite 별", 'Bo, "II"', 120),
        make_tournament_page("_Hidden", "Ana", 2.5),
    ]
    request = {
        "dataset_a": "Élite 별",
        "player_a": 'Bo, "II"',
        "dataset_b": "_Hidden",
        "player_b": "Ana",
    }
    folder = write_inputs(tmp_path, site_pages=pages, compare_requests=[request])
    tournament_csv_export(spark, folder, warehouse)
    assert tuples(dataset_catalogue(spark, warehouse)) == [
        ("_Hidden.csv", "_Hidden"),
        ("Élite 별.csv", "Élite 별"),
    ]
    assert tuples(dataset_records(spark, warehouse), "cell_text") == [
        ("120",),
        ("2.5",),
        ("Ana",),
        ('Bo, "II"',),
    ]
    radar_df = player_radar(spark, warehouse).filter("subject = 'KDA'")
    assert tuples(radar_df, "player_name", "radar_value") == [
        ("Ana", 2.5),
        ('Bo, "II"', 100.0),
    ]
    assert tuples(player_detail(spark, warehouse), "display_text") == [
        ("120.00",),
        ("2.50",),
    ]
    assert tuples(dataset_lookup(spark, warehouse, folder), "lookup_status") == [
        ("found",),
        ("found",),
    ]
    assert tuples(
        player_compare(spark, warehouse, folder).filter("subject = 'KDA'")
    ) == [(1, "KDA", 100, 2.5, 120, 2.5)]


def test_publish_upserts_objects_and_preserves_others(spark, tmp_path, warehouse):
    def publish_and_collect(folder):
        return tuples(
            player_pages_publish(spark, folder, warehouse),
            "dataset_name",
            "origin",
            "player_name",
            "kda",
        )

    bodies = {
        "Down.csv": "Player,KDA\nOld,1\n",
        "Cup.csv": "Player\nOld\n",
        "Bare.csv": "Player\n",
        "note.json": "{}",
    }
    failed_page = make_tournament_page("Down", "Lost", 0) | {"http_status": 503}
    first_input_dir = write_inputs(
        tmp_path / "first",
        bucket_files=[
            {"object_key": key, "body": body} for key, body in bodies.items()
        ],
        site_pages=[
            make_tournament_page("Cup", "Ana", 2),
            make_tournament_page(".New", "Bo", 3),
            failed_page,
        ],
    )
    common_rows = [
        ("Bare", "kept", "", None),
        ("Cup", "replaced", "Ana", 2.0),
        ("Down", "kept", "Old", 1.0),
    ]
    assert publish_and_collect(first_input_dir) == [
        (".New", "added", "Bo", 3.0),
        *common_rows,
    ]
    assert tuples(
        Store(spark, warehouse).read("player_page_objects_rejects"), "reason"
    ) == [("http_503",)]
    files = list_table_files(spark, warehouse, "player_page_objects")
    assert publish_and_collect(first_input_dir) == [
        (".New", "added", "Bo", 3.0),
        *common_rows,
    ]
    assert list_table_files(spark, warehouse, "player_page_objects") == files

    second_input_dir = write_inputs(
        tmp_path / "second", site_pages=[make_tournament_page(".New", "Cy", 4)]
    )
    assert publish_and_collect(second_input_dir) == [
        (".New", "added", "Cy", 4.0),
        *common_rows,
    ]
    assert dataset_catalogue(spark, warehouse).count() == 4


def test_published_profiles_match_bucket_containing_exports(spark, input_dir, tmp_path):
    bodies = {
        file["object_key"]: file["body"]
        for file in read_input_rows(input_dir, "bucket_files")
    }
    for name, table in expected_tournament_tables(input_dir).items():
        csv.writer(buffer := io.StringIO(), quoting=csv.QUOTE_ALL).writerows(table)
        bodies[name] = buffer.getvalue()
    bucket = write_inputs(
        tmp_path,
        bucket_files=[
            {"object_key": key, "body": body} for key, body in bodies.items()
        ],
    )
    published_df = player_pages_publish(spark, input_dir)
    players_df = published_df.filter("name_no IS NOT NULL")
    key_columns = ("object_key", "player_name")
    assert set(tuples(published_df, "object_key", "dataset_name")) == set(
        tuples(dataset_catalogue(spark, bucket))
    )
    assert tuples(players_df, *key_columns, "name_no") == tuples(
        dataset_player_names(spark, bucket), *key_columns, "name_no"
    )
    first_blood_df = player_radar(spark, bucket).filter("subject = 'FB'")
    assert tuples(players_df, *key_columns, "fb") == tuples(
        first_blood_df, *key_columns, "original_value"
    )


def test_player_export_round_trips_through_csv(spark, input_dir):
    seasons, splits = plain_pages.player_scope(input_dir)
    rows = [
        row
        for row in plain_pages.players(input_dir)
        if row["season"] in seasons[3:] and row["split"] in splits
    ]
    assert rows
    assert_same_rows(
        players_csv_export(spark, input_dir), map(plain_pages.typed_player, rows)
    )


def test_selected_tournaments_are_written_with_a_header(spark, tmp_path, warehouse):
    body = '{"S9": [{"trname": "abc Open", "region": "EU"}, {"trname": "abcd Open"}], "S8": [{"trname": "ABC Old"}]}'
    folder = write_inputs(tmp_path, tournament_docs=[{"body": body}])
    tournament_keyword_filter(spark, folder, warehouse, season="S9", keywords=["Abc"])
    (path,) = Store(spark, warehouse).paths("selected_tournaments")
    assert read_csv_folder(path) == [
        ["tournament_name", "keyword", "region"],
        ["abc Open", "ABC", "EU"],
    ]


def test_dashboard_refresh_publishes_every_page(spark, hostile_dir, warehouse):
    bi_report_refresh(spark, hostile_dir, warehouse)
    store = Store(spark, warehouse)
    assert_same_rows(
        store.read("report_team_comparison"),
        run_reference_sql(hostile_dir, "team_compare"),
    )
    assert_same_rows(
        store.read("report_tournament_trends"),
        run_reference_sql(hostile_dir, "tournament_trends"),
    )
    assert_same_rows(
        store.read("report_player_comparison"),
        run_reference_sql(hostile_dir, "player_opponent_compare"),
    )
    assert_same_rows(
        store.read("report_player_trends"),
        run_reference_sql(hostile_dir, "player_season_trend"),
    )
