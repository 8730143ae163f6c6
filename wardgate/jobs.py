"""Registry of jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardgate import streaming
from wardgate.plans import (
    auditing,
    changes,
    identity,
    learning,
    loading,
    reports,
    views,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        auditing,
        loading,
        changes,
        identity,
        views,
        reports,
        learning,
        streaming,
    )
    for name in package.__all__
}
