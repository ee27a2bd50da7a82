"""End-to-end tests for the command-line interface."""

import json

import pytest
from labourtide.cli import main
from labourtide.sources.database import JDBC_URL_KEY
from tests.sample_tables import FeedRows, release_files


@pytest.fixture
def command(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def write_release(base_dir, month, totals):
    """Write a release's export files for one region and return the release directory."""
    for _, file_name, feed, release_date, _, content in release_files(
        month, FeedRows().add("Vale <V1>", totals)
    ):
        path = base_dir / f"release_date={release_date}" / f"feed={feed}" / file_name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
    return path.parents[1]


@pytest.mark.parametrize(
    ("step", "folder"), [("publish", "--warehouse"), ("rebuild", "--source")]
)
def test_database_commands_require_jdbc_url(command, tmp_path, step, folder):
    with pytest.raises(RuntimeError, match=JDBC_URL_KEY):
        command(step, folder, tmp_path)


def test_refresh_fails_while_latest_release_is_blocked(command, tmp_path):
    refresh_args = (
        "refresh",
        "--files",
        tmp_path / "files",
        "--warehouse",
        tmp_path / "warehouse",
    )
    write_release(tmp_path / "files", 1, {2019: 1.0})
    assert command(*refresh_args) == 1
    write_release(tmp_path / "files", 2, {2019: 1.0, 2020: 1.0, 2023: 1.0})
    assert command(*refresh_args) == 0


def test_land_rejects_directory_without_feeds(command, tmp_path):
    write_release(tmp_path / "files", 1, {2019: 1.0})
    with pytest.raises(FileNotFoundError):
        command(
            "land", "--files", tmp_path / "files", "--warehouse", tmp_path / "warehouse"
        )
    assert not (tmp_path / "warehouse").exists()


def test_jobs_are_listed_with_descriptions(command, capsys):
    assert command("jobs") == 0
    assert (
        "stream_labour_panel         Keep the panel current" in capsys.readouterr().out
    )


def test_conflicting_settings_are_rejected(command, tmp_path):
    with pytest.raises(SystemExit):
        command("marts", "--warehouse", tmp_path, "--shock-year", 2030)
