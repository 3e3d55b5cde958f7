"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rakewell.plans import (
    checks,
    estimates,
    exchange,
    features,
    models,
    publishing,
    samples,
    streams,
    tabulations,
    weighting,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        samples,
        exchange,
        weighting,
        estimates,
        tabulations,
        features,
        models,
        checks,
        streams,
        publishing,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
