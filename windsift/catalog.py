"""Registry of named queries. Each takes a Spark session, the source tables and, in most cases, settings."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from windsift.analytics import queries as analytics
from windsift.jobs import queries as jobs
from windsift.models import queries as models
from windsift.plans import queries as plans
from windsift.plans.fleet import Fleet
from windsift.quality import queries as quality
from windsift.steps import choosing, decoding, matching

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        jobs,
        plans,
        quality,
        analytics,
        models,
        decoding,
        matching,
        choosing,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(name: str, fleet: Fleet) -> DataFrame:
    """Run a query by name. Queries on the same fleet reuse its intermediate results."""
    query = QUERIES[name]
    if "settings" in inspect.signature(query).parameters:
        return query(fleet.tables.spark, fleet, fleet.settings)
    return query(fleet.tables.spark, fleet)
