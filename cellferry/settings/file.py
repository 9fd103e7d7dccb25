"""The TOML settings file for the CLI. See the README for an example."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from cellferry.errors import InvalidArgumentError, InvalidSettingsError
from cellferry.settings.catalog import Catalog, TargetTable
from cellferry.settings.layouts import Layouts, LoadSpec


@dataclass(frozen=True)
class SettingsFile:
    """A parsed settings file.

    Attributes:
        workspace: The root directory for staged text, cell files and the target.
        layouts: One :class:`LoadSpec` for each ``[tables.<name>]`` section.
        slices: The ``slices`` entry of each table section that defines one.
        catalog: One :class:`TargetTable` for each ``[target.<name>]`` section.
        databases: The JDBC options of each ``[databases.<name>]`` section.
    """

    workspace: str
    layouts: Layouts
    slices: Mapping[str, Mapping[str, Any]]
    catalog: Catalog
    databases: Mapping[str, Mapping[str, str]]

    @classmethod
    def read(cls, path: str) -> SettingsFile:
        """Read and validate a settings file."""
        try:
            config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            tables = config.get("tables", {})
            slices = {
                name: table.pop("slices")
                for name, table in tables.items()
                if "slices" in table
            }
            layouts = Layouts(LoadSpec(name, **table) for name, table in tables.items())
            for spec in layouts:
                spec.check_folders()
            return cls(
                config["workspace"],
                layouts,
                slices,
                Catalog(
                    TargetTable(name, **table)
                    for name, table in config.get("target", {}).items()
                ),
                config.get("databases", {}),
            )
        except (OSError, tomllib.TOMLDecodeError, KeyError, TypeError) as error:
            raise InvalidSettingsError(
                f"cannot use the settings in {path}: {error!r}"
            ) from error

    def connection(self, database: str) -> dict[str, str]:
        """Return a database's JDBC options, with the password from the environment variable in ``password_env``."""
        if "url" not in self.databases.get(database, {}):
            raise InvalidArgumentError(
                f"the settings have no url for the database {database!r}"
            )
        options = dict(self.databases[database])
        if env_var := options.pop("password_env", None):
            if env_var not in os.environ:
                raise InvalidSettingsError(
                    f"the environment variable {env_var} is not set"
                )
            options["password"] = os.environ[env_var]
        return options
