"""Tests for generic operators against brute-force results, using rows generated near time slot boundaries."""

import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatledger.functions.times import DAY, HOUR, MINUTE
from chatledger.operators import timeline
from chatledger.operators.joins import lookup_join
from chatledger.operators.overlap import count_shared_members
from chatledger.operators.ranking import rank_distinct_values, with_global_row_number
from chatledger.operators.regression import with_quadratic_fit
from chatledger.session import session_settings
from tests.builders import at, create_df, collect_sorted_tuples

MIDNIGHT = "2022-03-01 00:00:00"
EVENT_SCHEMA = "key string, timestamp timestamp, id int, value string"

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
small_or_huge_ints = st.integers(-2, 2) | st.integers(-(2**63), 2**63 - 1)


def generate_events(seed: int, slot_ms: int, count: int = 400) -> list[tuple]:
    """Return sorted (key, milliseconds, id, value) events with duplicates; about a third share one hot key."""
    rng = random.Random(seed)
    events = [
        (
            rng.choice(["hot"] * 15 + [str(number) for number in range(30)]),
            rng.randrange(8) * slot_ms + rng.choice([0, 0, 1, -1, slot_ms // 2]),
            rng.randrange(8),
            rng.choice(["a", "a", "b", ""]),
        )
        for _ in range(count)
    ]
    return sorted(events + events[::9])


def create_events_df(spark, events: list[tuple]):
    rows = [(key, at(MIDNIGHT, ms), *rest) for key, ms, *rest in events]
    return create_df(spark, EVENT_SCHEMA, rows)


def group_by_key(events: list[tuple]) -> dict[str, list[tuple]]:
    return {
        key: [e[1:] for e in group]
        for key, group in itertools.groupby(events, lambda e: e[0])
    }


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(spark.range(1), create_df(spark, "id int", [(0,)]), ["id"])


def test_sessions_split_only_when_gap_is_exceeded(spark):
    events, expected = generate_events(1, MINUTE), []
    for key, group in group_by_key(events).items():
        times = [ms for ms, _, _ in group]
        boundaries = [
            0,
            *(i for i in range(1, len(times)) if times[i] - times[i - 1] > MINUTE),
            len(times),
        ]
        for start, end in itertools.pairwise(boundaries):
            expected.append(
                (
                    key,
                    at(MIDNIGHT, times[start]),
                    at(MIDNIGHT, times[end - 1]),
                    end - start,
                )
            )

    spans_df = timeline.aggregate_slot_spans(
        create_events_df(spark, events), ["key"], MINUTE
    )
    assert (
        collect_sorted_tuples(timeline.merge_spans(spans_df, ["key"], MINUTE))
        == expected
    )


def test_value_runs_continue_across_hours(spark):
    events, expected = generate_events(2, HOUR), []
    for key, group in group_by_key(events).items():
        timestamped_values = [(at(MIDNIGHT, ms), value) for ms, _, value in group]
        runs = [
            list(run)
            for _, run in itertools.groupby(timestamped_values, lambda event: event[1])
        ]
        for run_number, run in enumerate(runs, 1):
            next_start = runs[run_number][0][0] if run_number < len(runs) else None
            expected.append(
                (
                    key,
                    run_number,
                    run[0][1],
                    run[0][0],
                    run[-1][0],
                    len(run),
                    next_start,
                )
            )

    assert (
        collect_sorted_tuples(
            timeline.find_value_runs(
                create_events_df(spark, events), ["key"], "value", ["id"]
            )
        )
        == expected
    )


def test_as_of_join_matches_latest_state_with_unbounded_lookback(spark):
    rows = generate_events(3, HOUR)
    states = generate_events(4, HOUR, count=90)
    expected = []
    for key, ms, *_ in rows:
        latest = max(
            (state[1:3] for state in states if state[0] == key and state[1] <= ms),
            default=None,
        )
        expected.append((key, at(MIDNIGHT, ms), latest and latest[1]))

    input_dfs = create_events_df(spark, rows), create_events_df(spark, states)
    joined_df = timeline.as_of_join(*input_dfs, ["key"], F.col("id"), "found")
    assert collect_sorted_tuples(joined_df, "key", "timestamp", "found") == expected


def test_count_events_around_uses_half_open_intervals(spark):
    rows = generate_events(5, MINUTE)
    events = generate_events(6, MINUTE)

    def count_in_window(key: str, start: int) -> int:
        return sum(
            event[0] == key and start <= event[1] < start + MINUTE for event in events
        )

    counts_df = timeline.count_events_around(
        create_events_df(spark, rows), create_events_df(spark, events), ["key"], MINUTE
    )
    assert collect_sorted_tuples(counts_df, "key", "timestamp", "before", "after") == [
        (
            key,
            at(MIDNIGHT, ms),
            count_in_window(key, ms - MINUTE),
            count_in_window(key, ms),
        )
        for key, ms, *_ in rows
    ]


def test_rolling_distinct_count_deduplicates_ids_within_window(spark):
    events, expected = generate_events(7, DAY), []
    for key, group in group_by_key(events).items():
        for day in sorted({ms // DAY for ms, _, _ in group}):
            counts = [
                len({i for ms, i, _ in group if day - n < ms // DAY <= day})
                for n in (1, 3)
            ]
            expected.append((key, at(MIDNIGHT, day * DAY).date(), *counts))

    window_days = {"one": 1, "three": 3}
    assert (
        collect_sorted_tuples(
            timeline.rolling_distinct_count(
                create_events_df(spark, events), ["key"], "id", window_days
            )
        )
        == expected
    )


@pytest.mark.parametrize("size", [1, 3, 7])
def test_first_burst_window_bounds_are_inclusive(spark, size):
    events, expected = generate_events(8, MINUTE), []
    for key, group in group_by_key(events).items():
        bursts = [
            end
            for end, _, _ in group
            if len({i for ms, i, _ in group if 0 <= end - ms <= MINUTE}) >= size
        ]
        expected += [(key, at(MIDNIGHT, ms)) for ms in bursts[:1]]

    assert (
        collect_sorted_tuples(
            timeline.find_first_burst(
                create_events_df(spark, events), ["key"], "id", size, MINUTE
            )
        )
        == expected
    )


@few_examples
@given(st.lists(st.tuples(st.sampled_from("ab"), small_or_huge_ints), min_size=30))
def test_rank_distinct_values_counts_smaller_values(spark, rows):
    expected = [
        (
            key,
            value,
            frequency,
            sum(k == key and v < value for k, v in rows),
            sum(k == key for k, _ in rows),
        )
        for (key, value), frequency in sorted(Counter(rows).items())
    ]
    assert (
        collect_sorted_tuples(
            rank_distinct_values(
                create_df(spark, "key string, value bigint", rows), ["key"], "value"
            )
        )
        == expected
    )


def test_global_row_numbers_are_consecutive_across_partitions_and_duplicates(spark):
    value = F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") * 7919 % 1000)
    df = spark.range(0, 3000, 1, 6).select(value.alias("value"))

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = collect_sorted_tuples(with_global_row_number(df, ["value"]))

    assert numbered_rows == [
        (row_number, *row)
        for row_number, row in enumerate(collect_sorted_tuples(df), 1)
    ]


@pytest.mark.parametrize("narrow", [0, 3, 64])
def test_shared_member_counts_match_across_strategies(spark, narrow):
    rng = random.Random(9)
    memberships = {
        member: rng.sample(range(12), rng.choice([1, 2, 2, 6]))
        for member in range(3000)
    }
    memberships |= {-1: range(40), -2: [20, 21], -3: [21, 50]}
    rows = [
        (group, member) for member, groups in memberships.items() for group in groups
    ]
    sizes = Counter(group for group, _ in rows)
    pair_counts = Counter(
        pair
        for groups in memberships.values()
        for pair in itertools.combinations(sorted(groups), 2)
    )

    overlap_df = count_shared_members(
        create_df(spark, "team int, person int", rows * 2),
        "team",
        "person",
        narrow=narrow,
    )

    assert collect_sorted_tuples(overlap_df) == sorted(
        (a, b, n, sizes[a], sizes[b]) for (a, b), n in pair_counts.items() if n >= 2
    )


def test_count_shared_members_handles_full_bitmasks(spark):
    df = spark.range(100_000).select("id", F.explode(F.lit(["a", "b"])).alias("team"))
    assert collect_sorted_tuples(count_shared_members(df, "team", "id", narrow=1)) == [
        ("a", "b", *[100_000] * 3)
    ]


def test_quadratic_fit_is_accurate_for_large_x_and_requires_three_distinct_x(spark):
    xs = [100_000, 500_000, 1_000_000, 2_000_000, 2_000_000, 4_000_000]
    rows = [("curve", x, 1000 + 0.02 * x + 1e-9 * x * x) for x in xs]
    rows += [("pair", 1, 1.0), ("pair", 1, 2.0), ("pair", 2, 3.0), ("point", 5, 5.0)]

    fit_df = with_quadratic_fit(
        create_df(spark, "key string, x int, y double", rows), ["key"], "x", "y"
    )

    assert fit_df.count() == len(rows)
    for key, _, y, *actual in collect_sorted_tuples(fit_df):
        expected = pytest.approx([y, 1000, 0.02, 1e-9], rel=1e-10, abs=0)
        assert actual == (expected if key == "curve" else [None] * 4)
