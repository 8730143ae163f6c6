"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from wardgate.model import Model

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Lets a task write accepted and quarantined rows concurrently instead of sorting them first.
    OPEN_WRITERS: "4",
    # A job over the whole model generates several times the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("wardgate").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_conf_default(spark: SparkSession, setting: str, value: str) -> None:
    """Set a runtime config option that an operator depends on, unless it is already set."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


@contextmanager
def default_while(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Like :func:`set_conf_default`, but revert the change when the context exits."""
    was_unset = spark.conf.get(setting, None) is None
    set_conf_default(spark, setting, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(setting)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Collection[Item],
    after: Callable[[Item], Iterable[Item]] = lambda item: (),
) -> dict[Item, Result]:
    """Run ``func`` on each item concurrently, so small tables can use task slots left idle by a large one.

    ``after`` returns an item's dependencies. The item waits for those that precede it in ``items`` and
    fails if any of them fail. Each item gets its own thread, so keep ``items`` small. The threads
    inherit the caller's job group and scheduler pool.
    """

    def run_when_ready(item: Item, dependencies: list[Future]) -> Result:
        for future in dependencies:
            future.result()
        return func(item)

    futures: dict[Item, Future] = {}
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        for item in items:
            dependencies = [
                futures[upstream] for upstream in after(item) if upstream in futures
            ]
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_when_ready), item, dependencies
            )
    return {item: future.result() for item, future in futures.items()}


def run_parents_first(
    spark: SparkSession,
    model: Model,
    tables: Iterable[str],
    func: Callable[[str], Result],
) -> dict[str, Result]:
    """Run ``func`` for each table as soon as it has finished for that table's parents."""
    return run_concurrently(
        spark,
        func,
        sorted(tables, key=model.level),
        after=lambda name: model[name].parents,
    )


def run_children_first(
    spark: SparkSession,
    model: Model,
    tables: Iterable[str],
    func: Callable[[str], Result],
) -> dict[str, Result]:
    """Run ``func`` for each table as soon as it has finished for the child tables that reference it."""
    deepest_first = sorted(tables, key=model.level, reverse=True)
    return run_concurrently(
        spark,
        func,
        deepest_first,
        after=lambda name: [link.table for link in model.links_to(name)],
    )
