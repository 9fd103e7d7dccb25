"""Tests for data dates, date windows, path templates and settings validation."""

from __future__ import annotations

from datetime import date

import pytest

from cellferry import Batch, Catalog, DateWindow, Layouts, LoadSpec, TargetTable
from cellferry.errors import (
    InvalidArgumentError,
    InvalidSettingsError,
    UnknownFamilyError,
    UnknownTableError,
)
from cellferry.settings.file import SettingsFile


@pytest.mark.parametrize(
    ("data_date", "look_back", "begin"),
    [
        ("20191101", {"months": 2}, date(2019, 9, 1)),
        ("20191101", {}, date(2019, 10, 1)),
        ("20191101", {"days": 7}, date(2019, 10, 25)),
        ("20190331", {"months": 1}, date(2019, 2, 28)),
        ("20200331", {"months": 1}, date(2020, 2, 29)),
        ("20200115", {"months": 13}, date(2018, 12, 15)),
    ],
)
def test_window_looks_back_from_data_date(data_date, look_back, begin):
    assert DateWindow.ending(data_date, **look_back) == DateWindow(
        begin, date.fromisoformat(data_date)
    )


@pytest.mark.parametrize(
    "look_back",
    [{"months": 1, "days": 1}, {"months": 0}, {"days": -1}, {"months": 10**6}],
)
def test_invalid_look_back_is_rejected(look_back):
    with pytest.raises(InvalidSettingsError):
        DateWindow.ending("20191101", **look_back)


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "2019111",
        "2019-11-01",
        "20191131",
        "２0191101",
        "20191101\n",
        20191101,
    ],
)
def test_malformed_data_date_is_rejected(text):
    with pytest.raises(InvalidArgumentError):
        Batch("t", text)


def test_version_is_utc_midnight_of_data_date():
    assert Batch("t", "20191101").version == 1_572_566_400_000
    assert Batch("t", "19691231").version == -86_400_000


@pytest.mark.parametrize("table", ["../other", "..", ".", "", "a/b", "*", "{date}"])
def test_table_name_is_escaped_to_single_path_segment(table):
    root, table_segment, data_date = (
        Batch(table, "20191101").folder("staged/{table}/{date}").split("/")
    )
    assert (root, data_date) == ("staged", "20191101")
    assert table_segment.strip(".") and not set(table_segment) & set("*{}")


@pytest.mark.parametrize(
    "flaw",
    [
        {"columns": []},
        {"columns": ["K", "A", "A"]},
        {"columns": "K,A"},
        {"delimiter": ""},
    ],
)
def test_invalid_load_spec_is_rejected(flaw):
    with pytest.raises(InvalidSettingsError):
        LoadSpec("t", **{"columns": ["K", "A"]} | flaw)


@pytest.mark.parametrize(
    "folders",
    [
        {"input_path": "staged/{table}"},
        {"output_path": "cells"},
        {"input_path": "x/{date}", "output_path": "x/{date}"},
    ],
)
def test_colliding_path_templates_are_rejected(folders):
    spec = LoadSpec("t", ["K", "A"], **folders)
    with pytest.raises(InvalidSettingsError):
        spec.check_folders()


@pytest.mark.parametrize("split_keys", [["b", "a"], ["a", "a"], [""], ["😀", "～"]])
def test_split_keys_must_ascend_in_byte_order(split_keys):
    with pytest.raises(InvalidSettingsError):
        TargetTable("t", split_keys=split_keys)


@pytest.mark.parametrize(
    "content",
    [
        "not toml",
        "tables.t.columns = ['K']",
        "workspace = 'w'\ntables.t = { columns = ['K'], colour = 'red' }",
        "workspace = 'w'\ntables.t = { columns = ['K'], input_path = 'staged' }",
    ],
)
def test_invalid_settings_file_is_rejected(tmp_path, content):
    (tmp_path / "settings.toml").write_text(content)
    with pytest.raises(InvalidSettingsError):
        SettingsFile.read(str(tmp_path / "settings.toml"))


def test_unset_password_env_var_is_named_in_error(tmp_path, monkeypatch):
    monkeypatch.delenv("DB_PASSWORD", raising=False)
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "workspace = 'w'\ndatabases.d = { url = 'u', password_env = 'DB_PASSWORD' }"
    )
    with pytest.raises(InvalidSettingsError, match="DB_PASSWORD"):
        SettingsFile.read(str(settings_path)).connection("d")


def test_table_and_family_names_are_case_sensitive():
    catalog = Catalog([TargetTable("t", ["cf"])])
    catalog.require(LoadSpec("t", ["K"]))
    with pytest.raises(UnknownFamilyError):
        catalog.require(LoadSpec("t", ["K"], family="CF"))
    with pytest.raises(UnknownTableError):
        catalog.require(LoadSpec("T", ["K"]))
    with pytest.raises(UnknownTableError):
        Layouts([LoadSpec("t", ["K"])])["T"]
