"""The job registry and its registration decorator."""

from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_REGISTRY: dict[str, Callable[..., DataFrame]] = {}


def job[Job: Callable[..., DataFrame]](function: Job) -> Job:
    """Register a function that takes a SparkSession and a folder as a CLI command of the same name.

    Any other parameters must have defaults and become command options. The docstring is the help text.
    """
    JOB_REGISTRY[function.__name__] = function
    return function
