"""A report function bound to the parameters that a job runs it with."""

from collections.abc import Callable
from inspect import signature

from pyspark.sql import DataFrame


class Report:
    """Wraps any function that takes ``movies``, ``attributes`` or both, giving jobs a uniform interface."""

    def __init__(self, function: Callable[..., DataFrame], **parameters: object):
        self.name = function.__name__
        self._function = function
        self._parameters = parameters

    def build(self, movies: DataFrame, attributes: DataFrame) -> DataFrame:
        tables = {"movies": movies, "attributes": attributes}
        accepted_params = signature(self._function).parameters
        return self._function(
            **{
                name: table for name, table in tables.items() if name in accepted_params
            },
            **self._parameters
        )
