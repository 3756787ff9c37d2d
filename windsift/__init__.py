"""Build cleaned wind speed and metered output histories for a fleet of wind farms."""

from windsift.plans.fleet import Fleet
from windsift.session import build_session
from windsift.settings import Settings
from windsift.sources.database import DatabaseSource
from windsift.sources.delimited import TextSource
from windsift.sources.schemas import SourceError
from windsift.sources.tables import ParquetSource, Tables

__all__ = [
    "DatabaseSource",
    "Fleet",
    "ParquetSource",
    "Settings",
    "SourceError",
    "Tables",
    "TextSource",
    "build_session",
]
