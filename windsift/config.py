"""Load a job's sources and settings from a TOML file."""

import os
import tomllib
from dataclasses import dataclass
from datetime import timedelta
from string import Template
from typing import Any, Self

from windsift.jobs.extract import StagingArea
from windsift.settings import Settings
from windsift.sources.database import DatabaseSource
from windsift.sources.delimited import TextSource
from windsift.sources.tables import ParquetSource, Source

SOURCE_KINDS = {
    "parquet": ParquetSource,
    "text": TextSource,
    "database": DatabaseSource,
    "staged": StagingArea,
}


@dataclass(frozen=True)
class Config:
    """Data sources for the forecasting and settlement systems, plus the run settings."""

    forecasting: Source
    settlement: Source
    settings: Settings

    @classmethod
    def for_folder(cls, path: str) -> Self:
        """Create a config that reads all tables from one directory of Parquet extracts, with default settings."""
        return cls(ParquetSource(path), ParquetSource(path), Settings())

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load the `forecasting`, `settlement` and optional `settings` sections of a TOML file.

        Each source specifies a `kind` and the fields of the corresponding class. `${NAME}` in a database's `options`
        is expanded from environment variables, which keeps passwords out of the file. Durations are in minutes.
        """
        with open(path, "rb") as file:
            sections = tomllib.load(file)
        settings = _settings(sections.get("settings", {}))
        return cls(
            _build_source(**sections["forecasting"]),
            _build_source(**sections["settlement"]),
            settings,
        )


def _build_source(kind: str, **fields: Any) -> Source:
    if kind not in SOURCE_KINDS:
        raise ValueError(
            f"Unknown source kind {kind!r}; choose from {', '.join(SOURCE_KINDS)}"
        )
    if options := fields.get("options"):
        fields["options"] = {
            key: Template(str(value)).substitute(os.environ)
            for key, value in options.items()
        }
    return SOURCE_KINDS[kind](**fields)


def _settings(fields: dict[str, Any]) -> Settings:
    def convert(name: str, value: Any) -> Any:
        if name in ("forecast_horizon", "period_shift"):
            return timedelta(minutes=value)
        return tuple(value) if isinstance(value, list) else value

    return Settings(**{name: convert(name, value) for name, value in fields.items()})
