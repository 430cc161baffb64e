"""Discovery of named queries, which are the public functions of the `queries` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ticket_marts.learning import queries as learning
from ticket_marts.models import queries as models
from ticket_marts.plans import queries as plans
from ticket_marts.quality import queries as quality
from ticket_marts.reports import queries as reports
from ticket_marts.sources import queries as sources


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return queries by name. Each takes a session and a data directory; some also take dates."""
    return {
        name: function
        for module in (plans, sources, models, quality, reports, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
