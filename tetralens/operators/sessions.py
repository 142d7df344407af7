"""Skew-tolerant sessionization of events by actor."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralens.operators.skew import build_hot_key_predicate, lookup_join
from tetralens.sources.scratch import materialize


def sessionize(
    events: DataFrame,
    actor_col: str,
    time_col: str,
    gap: timedelta,
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Return one row per session, starting a new session after inactivity longer than ``gap``.

    The output has the actor, ``session_start``, ``session_end`` and one distinct count per entry in
    ``distinct_counts``, which maps output names to id columns. Events with a null actor or
    timestamp are dropped.

    Regular actors need a single shuffle. The events of a hot key, such as a system account, are
    never concentrated in one task, even if they all form one session.
    """
    if gap <= timedelta(0):
        raise ValueError("The session gap must be positive")
    gap_sql = f"INTERVAL '{gap.total_seconds():.6f}' SECOND"
    valid_df = events.select(actor_col, time_col, *distinct_counts.values()).where(
        F.col(actor_col).isNotNull() & F.col(time_col).isNotNull()
    )
    is_hot = build_hot_key_predicate(valid_df, [actor_col])
    regular_df = valid_df if is_hot is None else valid_df.where(~is_hot)
    sessionized_df = regular_df.withColumn(
        "session_start", _session_start(actor_col, time_col, time_col, gap_sql)
    )
    sessions = _aggregate_sessions(sessionized_df, actor_col, time_col, distinct_counts)
    if is_hot is None:
        return sessions
    hot_df = _assign_sessions_by_time_bucket(
        materialize(valid_df.where(is_hot).distinct()), actor_col, time_col, gap_sql
    )
    return sessions.union(
        _aggregate_sessions(hot_df, actor_col, time_col, distinct_counts)
    )


def _session_start(
    actor_col: str, start_col: str, end_col: str, gap_sql: str
) -> Column:
    """Return the session start for each activity interval from ``start_col`` to ``end_col``."""
    window = Window.partitionBy(actor_col).orderBy(start_col)
    is_same_session = F.col(start_col) - F.lag(end_col).over(window) <= F.expr(gap_sql)
    return F.max(F.when(is_same_session, None).otherwise(F.col(start_col))).over(window)


def _assign_sessions_by_time_bucket(
    events: DataFrame, actor_col: str, time_col: str, gap_sql: str
) -> DataFrame:
    """Assign sessions using gap-sized time buckets, so an actor's events in a bucket share a session.

    The window runs over non-empty buckets instead of events, so the time range bounds its size.
    """
    bucket = F.expr(f"({time_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {gap_sql}")
    bucketed_df = events.withColumn("_slot", bucket)
    session_starts = (
        bucketed_df.groupBy(actor_col, "_slot")
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .withColumn(
            "session_start", _session_start(actor_col, "_first", "_last", gap_sql)
        )
    )
    return lookup_join(bucketed_df, session_starts, [actor_col, "_slot"])


def _aggregate_sessions(
    events: DataFrame, actor_col: str, time_col: str, distinct_counts: Mapping[str, str]
) -> DataFrame:
    """Aggregate per session, unpivoting ids to avoid Spark's extra shuffle for multiple distinct counts."""
    exploded_ids = F.posexplode(F.array(*distinct_counts.values())).alias("kind", "id")
    return (
        events.select(actor_col, "session_start", time_col, exploded_ids)
        .groupBy(actor_col, "session_start", "kind", "id")
        .agg(F.max(time_col).alias("session_end"))
        .groupBy(actor_col, "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            *[
                F.expr(f"count(id) FILTER (WHERE kind = {index}) AS {name}")
                for index, name in enumerate(distinct_counts)
            ],
        )
    )
