"""Operators over calendar days and date ranges.

Each aggregates to one row per group and day before sorting. A window partition therefore holds at
most one row per calendar day, even for a group with a third of the table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    floor,
    inline,
    isnull,
    lag,
    last,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from wardgate.operators.frames import repartition_by_hash
from wardgate.operators.lookup import lookup

START, END = "start_date", "end_date"

# Bucket width for the range join. Periods are compared only if they share a bucket.
OVERLAP_BUCKET_DAYS = 32

# Target number of period starts per tile, for one owner and bucket. Each tile is joined by one task.
OVERLAP_TILE_SIZE = 32


def merge_periods(periods: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Merge the overlapping or adjacent periods of each group (gaps and islands).

    ``start_date`` is inclusive and ``end_date`` exclusive. The result adds ``merged``, the number of
    periods combined, and ``gap_days`` since the previous merged period.
    """
    by_start = Window.partitionBy(*group_columns).orderBy(START)
    previous_max_end = F.max(END).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(*group_columns, START)
        .agg(F.max(END).alias(END), count("*").alias("merged"))
        .withColumn(
            "gap_days",
            when(col(START) > previous_max_end, datediff(START, previous_max_end)),
        )
        .withColumn("_run", count("gap_days").over(by_start))
        .groupBy(*group_columns, "_run")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias(END),
            F.sum("merged").alias("merged"),
            F.max("gap_days").alias("gap_days"),
        )
        .drop("_run")
    )


def daily_totals(
    periods: DataFrame, group: str, weights: Sequence[str], date_column: str
) -> DataFrame:
    """Sum each weight over the active periods, for each group and day covered by a period.

    Each period becomes two deltas, positive at its start and negative at its end. Days are exploded only
    after the running sum, so a century-long period costs no more to aggregate than a week-long one.
    """
    boundaries = array(
        struct(col(START).alias(date_column), lit(1).alias("_sign")),
        struct(col(END).alias(date_column), lit(-1).alias("_sign")),
    )
    deltas = (
        periods.select(group, *weights, inline(boundaries))
        .groupBy(group, date_column)
        .agg(
            F.sum("_sign").alias("_open"),
            *(F.sum(col(name) * col("_sign")).alias(name) for name in weights)
        )
    )
    by_day = Window.partitionBy(group).orderBy(date_column)
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(by_day) for name in ("_open", *weights)}
        | {"_next": lead(date_column).over(by_day)}
    )
    days = explode(sequence(date_column, date_sub("_next", 1)))
    return running_totals.filter(col("_open") > 0).select(
        group, days.alias(date_column), *weights
    )


def find_overlaps(periods: DataFrame, owner: str, label: str) -> DataFrame:
    """Find the periods that start during a period with the same owner and a different label.

    Returns the owner, the starting period's ``label`` and ``start_date``, and the active period's label
    as ``running``. The range join is bucketed by date, so periods that are far apart are never compared.
    A bucket in which many of an owner's periods start is salted into tiles that go to different tasks.
    """

    def to_bucket(date_column: str, days_back: int = 0) -> Column:
        return floor((unix_date(date_column) - days_back) / OVERLAP_BUCKET_DAYS)

    starts = periods.select(owner, to_bucket(START).alias("_bucket"), label, START)
    buckets = starts.groupBy(owner, "_bucket").agg(
        ceil(count("*") / OVERLAP_TILE_SIZE).alias("_tiles")
    )
    starts = lookup(starts, buckets.filter("_tiles > 1"), [owner, "_bucket"])
    starts = starts.withColumn(
        "_tile", pmod(xxhash64(label, START), coalesce("_tiles", lit(1)))
    )
    # Explode only into buckets where some period starts, which bounds the fan-out of far-future end dates.
    owner_buckets = buckets.groupBy(owner).agg(
        collect_list(struct("_bucket", "_tiles")).alias("_stretches")
    )
    covered_buckets = F.filter(
        "_stretches",
        lambda x: x["_bucket"].between(to_bucket(START), to_bucket(END, days_back=1)),
    )
    active_periods = (
        lookup(periods, owner_buckets, owner, "inner")
        .select(owner, inline(covered_buckets), col(label).alias("running"), START, END)
        .withColumnsRenamed({START: "_from", END: "_until"})
        .withColumn("_tile", explode(sequence(lit(0), col("_tiles") - 1)))
    )
    join_keys = [owner, "_bucket", "_tile"]
    return (
        repartition_by_hash(starts, *join_keys)
        .join(repartition_by_hash(active_periods, *join_keys).hint("merge"), join_keys)
        .filter(
            (col(label) != col("running"))
            & (col("_from") <= col(START))
            & (col(START) < col("_until"))
        )
        .select(owner, label, START, "running")
    )


def sessionize(
    df: DataFrame, group: str, date_column: str, max_gap_days: int, session_column: str
) -> DataFrame:
    """Number the sessions of each group from 1. A gap of more than ``max_gap_days`` starts a new session."""
    by_day = Window.partitionBy(group).orderBy(date_column)
    sessions = (
        df.select(group, date_column)
        .distinct()
        .withColumn(
            "_after_gap",
            datediff(date_column, lag(date_column).over(by_day)) > max_gap_days,
        )
        .select(
            group,
            date_column,
            (count_if("_after_gap").over(by_day) + 1).cast("int").alias(session_column),
        )
    )
    return lookup(df, sessions, [group, date_column], "inner")


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    group: str,
    date_column: str,
    event_date_column: str,
) -> DataFrame:
    """Left join each row to its group's latest event on or before the row's date.

    Same-day ties go to the greatest event, comparing the remaining columns of ``events`` in order.
    """
    value_columns = [
        name for name in events.columns if name not in (group, event_date_column)
    ]
    event_structs = events.select(
        group,
        col(event_date_column).alias(date_column),
        struct(event_date_column, *value_columns).alias("_event"),
    )
    timeline = event_structs.unionByName(
        df.select(group, date_column), allowMissingColumns=True
    ).dropna(subset=[group, date_column])
    latest_events = (
        timeline.groupBy(group, date_column)
        .agg(F.max("_event").alias("_event"), bool_or(isnull("_event")).alias("_asked"))
        .withColumn(
            "_event",
            last("_event", ignorenulls=True).over(
                Window.partitionBy(group).orderBy(date_column)
            ),
        )
        .filter("_asked")
        .select(group, date_column, "_event.*")
    )
    return lookup(df, latest_events, [group, date_column])


def with_trailing_sums(
    series: DataFrame, time_index: Column, lags: range, sums: Mapping[str, str]
) -> DataFrame:
    """Add rolling sums over the days or months ``lags`` steps back, or 0 where the window is empty.

    ``series`` has one row per day or month, numbered by ``time_index``, so the unpartitioned window is
    bounded by the calendar rather than the data volume. ``sums`` maps each output column to its source column.
    """
    window = Window.orderBy(time_index).rangeBetween(-max(lags), -min(lags))
    return series.withColumns(
        {
            name: coalesce(F.sum(source).over(window), lit(0))
            for name, source in sums.items()
        }
    )
