from pathlib import Path

import pytest

from scrimlake.cli import main
from scrimlake.jobs import JOBS
from scrimlake.sources.store import Store
from tests.support import write_inputs


def test_every_job_has_help(capsys):
    for arguments in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            main(arguments)
        assert arguments[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_job_accepts_options_and_prints_result(spark, tmp_path, warehouse, capsys):
    folder = write_inputs(
        tmp_path,
        tournament_docs=[
            {"body": '{"S9": [{"trname": "abc Open"}, {"trname": "x Cup"}]}'}
        ],
    )
    main(
        [
            "tournament_keyword_filter",
            folder,
            "--warehouse",
            warehouse,
            "--season",
            "S9",
            "--keywords",
            "ABC",
            "DEF",
        ]
    )
    output = capsys.readouterr().out
    assert "abc Open" in output and "x Cup" not in output
    assert Store(spark, warehouse).tables() == ["selected_tournaments"]
