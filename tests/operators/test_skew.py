import random
from datetime import datetime, timedelta
from itertools import groupby
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, physical_plan
from tetralens.operators import skew
from tetralens.operators.frames import create_literal_df
from tetralens.operators.sessions import sessionize
from tetralens.operators.skew import build_hot_key_predicate, lookup_join
from tetralens.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)


@pytest.fixture
def skewed(spark):
    return spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_balances_hot_and_null_keys_across_partitions(spark, skewed, how):
    lookup_df = spark.range(5_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_rows(joined_df, skewed.join(lookup_df, "key", how).collect())
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.usefixtures("large_scale")
def test_uniform_and_empty_inputs_have_no_hot_keys(skewed):
    assert build_hot_key_predicate(skewed, ["id"]) is None
    assert build_hot_key_predicate(skewed.where("id < 0"), ["id"]) is None


@pytest.mark.usefixtures("large_scale")
def test_hot_key_sampling_is_cached_per_input_and_key(skewed, monkeypatch):
    frequent_keys_spy = Mock(wraps=skew._frequent_keys)
    monkeypatch.setattr(skew, "_frequent_keys", frequent_keys_spy)
    skewed_df = materialize(skewed)
    uniform_df = materialize(skewed.selectExpr("id", "id AS key"))
    for _ in range(3):
        assert build_hot_key_predicate(skewed_df.where("id > 0"), ["key"]) is not None
        assert build_hot_key_predicate(skewed_df.where("id > 0"), ["id"]) is None
        assert build_hot_key_predicate(uniform_df.where("id > 0"), ["key"]) is None
    assert frequent_keys_spy.call_count == 3


@pytest.fixture(scope="module")
def events():
    rng, rows = random.Random(3), []
    for actor, count in [(1, 400), *[(actor, 6) for actor in range(2, 30)]]:
        event_time = datetime(1969, 12, 30)
        for _ in range(count):
            event_time += rng.choice(
                [
                    timedelta(0),
                    SESSION_GAP / 7,
                    SESSION_GAP,
                    SESSION_GAP,
                    SESSION_GAP + timedelta(microseconds=1),
                ]
            )
            rows.append(
                (actor, event_time, rng.choice([None, 1, 2, 3]), rng.randrange(100))
            )
    return rows + rows[::5]


def reference_sessions(events):
    sessions = []
    for _, actor_events in groupby(
        sorted(events, key=lambda event: event[:2]), key=lambda event: event[0]
    ):
        previous_time = datetime.min
        for event in actor_events:
            if event[1] - previous_time > SESSION_GAP:
                sessions.append([])
            sessions[-1].append(event)
            previous_time = event[1]
    return [
        (
            *session[0][:2],
            session[-1][1],
            *[len({event[i] for event in session} - {None}) for i in (2, 3)],
        )
        for session in sessions
    ]


def spark_sessions(spark, events):
    invalid_events = [(None, datetime(2020, 1, 1), 1, 1), (1, None, 1, 1)]
    events_df = create_literal_df(
        spark, events + invalid_events, "actor int, at timestamp_ntz, a int, b int"
    )
    return sessionize(
        events_df, "actor", "at", SESSION_GAP, {"distinct_a": "a", "distinct_b": "b"}
    )


def test_sessionize_uses_single_shuffle(spark, events):
    sessions_df = spark_sessions(spark, events)
    assert physical_plan(sessions_df).count("Exchange") == 1
    assert_rows(sessions_df, reference_sessions(events))


@pytest.mark.usefixtures("large_scale")
def test_sessionize_splits_hot_key_into_time_slots(spark, events):
    sessions_df = spark_sessions(spark, events)
    assert "_slot" in physical_plan(sessions_df)
    assert_rows(sessions_df, reference_sessions(events))
