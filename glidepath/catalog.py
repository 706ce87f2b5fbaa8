"""Registry of the named queries that can be run on a capture."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from glidepath.analytics import queries as analytics
from glidepath.learning import queries as learning
from glidepath.models import queries as models
from glidepath.plans import queries as plans
from glidepath.quality import queries as quality
from glidepath.sources import queries as sources
from glidepath.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, models, quality, plans, streaming, analytics, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
