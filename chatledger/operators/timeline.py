"""Time-series operators for event data.

Keys can be heavily skewed, so these operators never put all of a key's events in one window
partition. Events are bucketed into time slots and duplicates are aggregated. Each window partition
holds either one short slot or one summary per slot, where the number of slots is bounded by the time
range regardless of event volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatledger.functions.times import DAY, HOUR, SECOND, slot
from chatledger.operators.joins import lookup_join, union_by_name, semi_join
from chatledger.operators.ranking import sum_before, top_k
from chatledger.workspace import materialize


def aggregate_slot_spans(
    events: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Compute the ``start``, ``end`` and ``events`` count per key and ``slot`` of width ``gap_ms``.

    No gap within a slot can exceed ``gap_ms``, so a span always belongs to a single session.
    """
    return events.groupBy(*keys, slot("timestamp", gap_ms).alias("slot")).agg(
        *_span_aggregates()
    )


def assign_session_numbers(
    spans: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Add a ``session`` number that increments after each gap over ``gap_ms``. Spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = F.coalesce(
        F.unix_millis("start") - F.unix_millis(prev_max_end) > gap_ms, F.lit(True)
    )
    session = F.count_if("_opens").over(window)
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("session", session)
        .drop("_opens")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Merge spans into sessions with ``start``, ``end`` and ``events`` columns."""
    sessions = assign_session_numbers(spans, keys, gap_ms).groupBy(*keys, "session")
    return sessions.agg(*_merged_span_aggregates()).drop("session")


def find_value_runs(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ties: Sequence[str],
    slot_widths: Sequence[int] = (HOUR, SECOND),
) -> DataFrame:
    """Find each key's maximal runs of the same non-null value (gaps and islands).

    Events are ordered by timestamp, the tie-breaker columns ``ties``, then ``value_col``. Each run has
    a ``run`` number, ``start``, ``end``, an ``events`` count and ``next``, the start of the next run.

    At the first of ``slot_widths``, most slots contain a single value and need no sorting. Mixed slots
    are split into runs recursively using the finer widths. Only their first and last runs can extend
    into other slots, so only those are included in the per-key window.
    """
    if not slot_widths:
        return _find_local_runs(events, keys, value_col, ties)
    slot_col = f"slot{slot_widths[0]}"
    slot_keys = [*keys, slot_col]
    events = events.withColumn(slot_col, slot("timestamp", slot_widths[0]))
    is_mixed = (F.min(value_col) != F.max(value_col)).alias("mixed")
    slots = materialize(
        events.groupBy(*slot_keys).agg(
            *_span_aggregates(), F.min(value_col).alias(value_col), is_mixed
        )
    )
    mixed_slots = materialize(slots.filter("mixed").select(*slot_keys))
    mixed_events = materialize(
        semi_join(events, mixed_slots, slot_keys).select(
            *slot_keys, "timestamp", *ties, value_col
        )
    )
    parts = materialize(
        find_value_runs(
            mixed_events, slot_keys, value_col, ties, slot_widths[1:]
        ).withColumnRenamed("run", "part")
    )

    part = F.col("part")
    is_last = F.col("next").isNull()
    uniform_slots = slots.filter(~F.col("mixed")).withColumn("part", F.lit(1))
    boundary_parts = union_by_name([uniform_slots, parts.filter((part == 1) | is_last)])
    window = Window.partitionBy(*keys).orderBy(slot_col, part)

    def assign_run_numbers(df: DataFrame) -> DataFrame:
        is_new_run = ~F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
        # A slot's last part advances the run number past the interior parts, which the window excludes.
        increment = F.when(part == 1, is_new_run.cast("int")).otherwise(part - 1)
        return df.withColumn("step", increment).withColumn(
            "run", F.sum("step").over(window)
        )

    merged_runs = (
        assign_run_numbers(boundary_parts)
        .withColumn("next", F.coalesce("next", F.lead("start").over(window)))
        .groupBy(*keys, "run", value_col)
        .agg(*_merged_span_aggregates(), F.max_by("next", slot_col).alias("next"))
    )
    first_runs = (
        assign_run_numbers(semi_join(boundary_parts, mixed_slots, keys))
        .filter(part == 1)
        .select(*slot_keys, "run")
    )
    interior_parts = lookup_join(
        parts.filter((part > 1) & ~is_last), first_runs, slot_keys, "inner"
    )
    return union_by_name(
        [merged_runs, interior_parts.withColumn("run", F.col("run") + part - 1)]
    ).select(merged_runs.columns)


def as_of_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], state: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the latest ``state`` for each row's key at or before its timestamp.

    Timestamp ties resolve to the greatest state. Rows and states are matched in hourly partitions,
    each seeded with the latest state from earlier hours.
    """
    timestamped_state = F.struct("timestamp", state.alias("value"))
    changes = semi_join(states, df, keys).select(
        *keys, "timestamp", timestamped_state.alias("state")
    )
    timeline = materialize(
        union_by_name(
            [changes, df.select(*keys, "timestamp", F.lit(True).alias("asked"))]
        )
        .groupBy(*keys, "timestamp")
        .agg(F.max("state").alias("state"), F.max("asked").alias("asked"))
        .withColumn("hour", slot("timestamp", HOUR))
    )
    prior_hours_window = (
        Window.partitionBy(*keys)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hour_start_states = (
        timeline.groupBy(*keys, "hour")
        .agg(F.max("state").alias("state"), F.max("asked").alias("asked"))
        .withColumn("state", F.max("state").over(prior_hours_window))
        .filter("asked")
        .drop("asked")
    )
    forward_fill_window = Window.partitionBy(*keys, "hour").orderBy(
        F.asc_nulls_first("timestamp")
    )
    resolved_states = (
        union_by_name([timeline, hour_start_states])
        .withColumn("state", F.max("state").over(forward_fill_window))
        .filter("asked")
        .select(*keys, "timestamp", F.col("state.value").alias(name))
    )
    return lookup_join(df, resolved_states, [*keys, "timestamp"])


def count_events_around(
    df: DataFrame, events: DataFrame, keys: Sequence[str], width_ms: int
) -> DataFrame:
    """Add counts of the events with the same key ``before`` and ``after`` each row's timestamp t.

    The ranges are [t - width_ms, t) and [t, t + width_ms). Each covers the tail of one slot and the
    head of the next, so running counts at the three boundaries give the result without a range join.
    """
    millis = F.unix_millis("timestamp")
    side = F.col("side")
    boundaries = (
        df.select(*keys, "timestamp")
        .distinct()
        .select("*", F.explode(F.lit([-1, 0, 1])).alias("side"))
        .withColumns(
            {"at": millis + side * width_ms, "slot": slot("timestamp", width_ms) + side}
        )
    )
    slot_keys = [*keys, "slot"]
    slotted_events = events.select(
        *keys, slot("timestamp", width_ms).alias("slot"), millis.alias("at")
    )
    timestamp_counts = (
        semi_join(slotted_events, boundaries, slot_keys)
        .groupBy(*slot_keys, "at")
        .count()
    )
    # Boundary rows sort before events with the same timestamp.
    head_count = sum_before("count", slot_keys, "at", F.asc_nulls_first("count"))
    slot_total = F.coalesce(
        F.sum("count").over(Window.partitionBy(*slot_keys)), F.lit(0)
    )

    def count_in_range(start_side: int) -> Column:
        return F.sum(
            F.when(side == start_side, F.col("tail")).when(
                side == start_side + 1, F.col("head")
            )
        )

    counts = (
        union_by_name([boundaries, timestamp_counts])
        .withColumns({"head": head_count, "tail": slot_total - head_count})
        .filter(side.isNotNull())
        .groupBy(*keys, "timestamp")
        .agg(count_in_range(-1).alias("before"), count_in_range(0).alias("after"))
    )
    return lookup_join(df, counts, [*keys, "timestamp"])


def rolling_distinct_count(
    events: DataFrame,
    keys: Sequence[str],
    member_col: str,
    window_days: Mapping[str, int],
) -> DataFrame:
    """Compute exact distinct member counts over trailing windows, per key and ``day`` with events.

    A visit counts until it leaves the window or the member's next visit supersedes it. Each visit
    therefore emits a +1 and a later -1 delta per window, regardless of window length, and a running
    sum of the deltas gives the counts.
    """
    day, next_visit = F.col("day"), F.col("nextVisit")
    visits = (
        events.select(
            *keys, member_col, slot("timestamp", DAY).cast("int").alias("day")
        )
        .distinct()
        .withColumn(
            "nextVisit",
            F.lead(day).over(Window.partitionBy(*keys, member_col).orderBy(day)),
        )
    )

    def build_delta(
        effective_day: Column, is_visit: bool, deltas: Mapping[str, int]
    ) -> Column:
        delta_cols = [F.lit(deltas.get(name, 0)).alias(name) for name in window_days]
        return F.struct(
            effective_day.alias("day"), F.lit(is_visit).alias("visited"), *delta_cols
        )

    increment = build_delta(day, True, dict.fromkeys(window_days, 1))
    decrements = [
        build_delta(F.least(next_visit, day + n), False, {name: -1})
        for name, n in window_days.items()
    ]
    running_window = Window.partitionBy(*keys).orderBy(day)
    return (
        visits.select(*keys, F.inline(F.array(increment, *decrements)))
        .groupBy(*keys, day)
        .agg(
            F.max("visited").alias("visited"),
            *[F.sum(name).alias(name) for name in window_days],
        )
        .withColumns({name: F.sum(name).over(running_window) for name in window_days})
        .filter("visited")
        .select(*keys, F.date_from_unix_date(day).alias("day"), *window_days)
    )


def find_first_burst(
    events: DataFrame,
    keys: Sequence[str],
    member_col: str,
    min_members: int,
    width_ms: int,
) -> DataFrame:
    """Find each key's first ``timestamp`` with ``min_members`` distinct members in the trailing ``width_ms``.

    The range covers the tail of one slot and the head of the next, so each window partition only needs
    the first ``min_members`` members of its slot and the last ``min_members`` of the previous slot.
    """
    slot_keys = [*keys, "slot"]

    def build_occurrence(boundary_col: str, slot_offset: int, direction: int) -> Column:
        millis = F.unix_millis(boundary_col).alias("at")
        return F.struct(
            (F.col("slot") + slot_offset).alias("slot"),
            F.lit(direction).alias("direction"),
            millis,
        )

    occurrences = aggregate_slot_spans(events, [*keys, member_col], width_ms).select(
        *keys,
        member_col,
        F.inline(
            F.array(build_occurrence("start", 0, 1), build_occurrence("end", 1, -1))
        ),
    )
    candidates = top_k(
        occurrences,
        [*slot_keys, "direction"],
        [F.col("direction") * F.col("at"), member_col],
        min_members,
    )
    trailing_window = (
        Window.partitionBy(*slot_keys).orderBy("at").rangeBetween(-width_ms, 0)
    )
    return (
        candidates.withColumn(
            "members", F.size(F.collect_set(member_col).over(trailing_window))
        )
        .filter(F.col("members") >= min_members)
        .groupBy(*keys)
        .agg(F.timestamp_millis(F.min("at")).alias("timestamp"))
    )


def _find_local_runs(
    events: DataFrame, keys: Sequence[str], value_col: str, ties: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("timestamp", *ties, value_col)
    return (
        events.groupBy(*keys, "timestamp", *ties, value_col)
        .agg(*_span_aggregates())
        .withColumn(
            "opens", ~F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
        )
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*keys, "run", value_col)
        .agg(*_merged_span_aggregates())
        .withColumn(
            "next", F.lead("start").over(Window.partitionBy(*keys).orderBy("run"))
        )
    )


def _span_aggregates() -> list[Column]:
    timestamp = F.col("timestamp")
    return [
        F.min(timestamp).alias("start"),
        F.max(timestamp).alias("end"),
        F.count("*").alias("events"),
    ]


def _merged_span_aggregates() -> list[Column]:
    return [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").alias("events"),
    ]
