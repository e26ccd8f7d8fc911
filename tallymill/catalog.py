"""Discovery of the named reports and trial runs exposed by the CLI."""

import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import queries as jobs
from tallymill.models import queries as models
from tallymill.plans.cases import queries as cases
from tallymill.plans.orders import queries as orders
from tallymill.plans.records import queries as records
from tallymill.plans.transactions import queries as transactions
from tallymill.plans.words import queries as words
from tallymill.plans.zipcodes import queries as zipcodes
from tallymill.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    orders,
    cases,
    transactions,
    words,
    records,
    zipcodes,
    models,
    jobs,
    streams,
)
_PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: lambda text: {"true": True, "false": False}[text],
    tuple: lambda text: tuple(text.split(",")),
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module. Each takes a session and a data directory."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_default_parameters(query: Query) -> dict[str, object]:
    """Return a query's parameters and their defaults, excluding the session and data directory."""
    _, _, *extra_parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in extra_parameters}


def parse_parameters(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse strings like `report_date=2025-03-01` into kwargs for `query`, using its defaults' types."""
    defaults = get_default_parameters(query)
    kwargs = {}
    for assignment in assignments:
        try:
            name, raw_value = assignment.split("=", 1)
            kwargs[name] = _PARAMETER_PARSERS[type(defaults[name])](raw_value)
        except (KeyError, ValueError) as error:
            raise ValueError(
                f"cannot set {assignment!r}; the defaults are {defaults}"
            ) from error
    return kwargs
