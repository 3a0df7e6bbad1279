"""An index of the predefined queries: functions that take ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from unitbook.analytics import queries as analytics
from unitbook.audits import queries as audits
from unitbook.lookups import dates, display, listings, matches, totals
from unitbook.models import queries as models
from unitbook.plans import queries as plans
from unitbook.reports import figures
from unitbook.reports import queries as reports
from unitbook.sources import queries as sources
from unitbook.storage import queries as storage
from unitbook.streaming import queries as streaming
from unitbook.upkeep import queries as upkeep

_QUERY_MODULES = (
    reports,
    figures,
    plans,
    analytics,
    audits,
    models,
    streaming,
    upkeep,
    sources,
    storage,
    listings,
    matches,
    totals,
    dates,
    display,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe(query: Callable[..., DataFrame]) -> str:
    """Format a query's name, optional parameters and docstring summary as one line."""
    _, _, *optional_params = inspect.signature(query).parameters
    summary = inspect.getdoc(query).split("\n\n")[0].replace("\n", " ")
    return f"{query.__name__}({', '.join(optional_params)}): {summary}"
