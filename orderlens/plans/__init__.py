"""Built-in reports. Each takes a SparkSession and a directory of the shop's tables, and returns a DataFrame.

Reports that run a job write its output to a scratch directory; call the job directly to use a persistent location.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import (
    audits,
    delivery,
    model_quality,
    serving,
    steps,
    tables,
    training,
)

Report = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Report]:
    """Return all reports, keyed by name."""
    return {
        name: report
        for module in (
            tables,
            delivery,
            audits,
            training,
            model_quality,
            serving,
            steps,
        )
        for name, report in vars(module).items()
        if inspect.isfunction(report)
        and report.__module__ == module.__name__
        and not name.startswith("_")
    }
