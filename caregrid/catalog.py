"""Catalog of named queries. Each is a public function that takes a SparkSession and an input table directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caregrid.plans.feeds import queries as feeds
from caregrid.plans.geography import queries as geography
from caregrid.plans.networks import queries as networks
from caregrid.plans.registry import queries as registry
from caregrid.plans.search import queries as search
from caregrid.plans.silver import queries as silver
from caregrid.plans.staging import queries as staging
from caregrid.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        registry,
        staging,
        silver,
        feeds,
        search,
        geography,
        networks,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
