"""Tests for the statistics and talent tables, using an export with hand-calculated expected results."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from chatledger import schemas
from chatledger.events import Events
from chatledger.plans import moderation, revenue, roster, statistics
from chatledger.queries import talents
from chatledger.queries.defaults import AGENCY
from tests.awkward import CLOSE, OPEN
from tests.builders import (
    at,
    ban,
    chat,
    deletion,
    create_df,
    superchat,
    collect_sorted_tuples,
    write_export,
)
from tests.comparison import assert_matches_sql

JANUARY = at("2022-01-25 12:00:00")
FEBRUARY = at("2022-02-01 00:00:00")
CHANNEL_B_FIELDS = {"originChannelId": "B", "originVideoId": "v2"}


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory) -> Events:
    def make_payment(author_id, amount, currency, color, message, **overrides) -> dict:
        payment_fields = {
            "purchaseAmount": amount,
            "currency": currency,
            "color": color,
        }
        return superchat(
            timestamp=JANUARY,
            authorChannelId=author_id,
            message=message,
            **payment_fields,
            **overrides,
        )

    export_dir = write_export(
        tmp_path_factory.mktemp("by-hand"),
        raw_chats=[
            chat(id="c1", timestamp=at("2021-03-13 00:00:00"), membership="1 year"),
            chat(id="c2", timestamp=at("2021-03-14 00:00:00"), membership="1 year"),
            chat(id="c3", timestamp=JANUARY, authorChannelId="u2"),
            chat(
                id="c4",
                timestamp=at("2022-01-21 00:00:00"),
                authorChannelId="u2",
                membership="new",
            ),
            chat(id="c5", timestamp=JANUARY, authorChannelId="u3"),
            chat(id="c6", timestamp=JANUARY, authorChannelId="u2", membership="new"),
            chat(
                id="c7",
                timestamp=JANUARY,
                authorChannelId="u4",
                membership="new",
                **CHANNEL_B_FIELDS,
            ),
            chat(id="c8", timestamp=FEBRUARY, **CHANNEL_B_FIELDS),
            chat(id="c9", timestamp=FEBRUARY, message=None, **CHANNEL_B_FIELDS),
        ],
        raw_bans=[
            ban("u2", timestamp=JANUARY),
            ban("u2", timestamp=JANUARY),
            ban("u4", timestamp=None, **CHANNEL_B_FIELDS),
            ban("u9", timestamp=at("2022-03-01 00:00:00"), **CHANNEL_B_FIELDS),
        ],
        raw_deletions=[
            deletion("c3", timestamp=JANUARY),
            deletion("c3", timestamp=JANUARY),
            deletion("c5", timestamp=JANUARY, retracted=True),
            deletion("c6", timestamp=JANUARY, retracted=None),
            deletion("c7", timestamp=FEBRUARY, **CHANNEL_B_FIELDS),
        ],
        raw_superchats=[
            make_payment("u1", 4.99, "USD", "lightblue", "thanks"),
            make_payment("u1", 1002.0, "JPY", "yellow", ""),
            make_payment("u2", 75.0, "KES", "blue", f"a{OPEN}x{CLOSE}😀"),
            make_payment("u3", 500.0, "NGN", "blue", None),
            make_payment("u4", 10000.0, "JPY", None, None, **CHANNEL_B_FIELDS),
            make_payment("u4", 5.0, "XXX", None, None, **CHANNEL_B_FIELDS),
        ],
        exchange_rates=[("USD", 110.8), ("JPY", 1.0), ("KES", 1.02), ("NGN", 0.0)],
        raw_channels=[
            (0, "A", 'あ, "A"', "Alpha", "Agency", "English 1st", "1000"),
            (1, "B", "Beta", "", "Agency", None, None),
            (2, "C", "Gamma", "Gamma", "Agency", "Knights 1st", "300"),
            (3, "D", "Delta", "Delta", "Agency", "INACTIVE", "50"),
            (4, "E", "Eps", None, "", None, "5"),
            (5, "F", "Official", None, "Agency", None, "5"),
        ],
        excluded_channels=[("F", "official")],
    )
    return Events(spark, export_dir)


@pytest.fixture(scope="module")
def panel(events):
    chat_stats_df = statistics.chat_stats(events.chats, events.bans, events.deletions)
    stats_df = statistics.combined_stats(
        chat_stats_df, statistics.superchat_stats(events.payments)
    )
    return roster.channel_panel(
        events.channels, stats_df, events.export.read("excluded_channels"), AGENCY
    )


def test_moderation_events_are_counted_by_event_month(events):
    assert collect_sorted_tuples(
        statistics.chat_stats(events.chats, events.bans, events.deletions)
    ) == [
        ("A", "2021-03", 2, 1, 1, 1, 0, 0),
        ("A", "2022-01", 4, 1, 2, 1, 1, 1),
        ("B", "2022-01", 1, 1, 1, 1, 0, 0),
        ("B", "2022-02", 1, 0, 1, 0, 0, 1),
    ]


def test_duplicate_moderation_events_do_not_duplicate_chats(events):
    flagged_df = moderation.flag_banned(
        moderation.flag_deleted(events.chats, events.deletions), events.bans
    )

    assert flagged_df.count() == 8
    assert collect_sorted_tuples(flagged_df.where("deleted_by_mod"), "id") == [
        ("c3",),
        ("c7",),
    ]
    assert collect_sorted_tuples(flagged_df.where("banned"), "id") == [
        ("c3",),
        ("c4",),
        ("c6",),
        ("c7",),
    ]


def test_revenue_is_rounded_per_payment_and_averages_are_truncated(events):
    assert collect_sorted_tuples(statistics.superchat_stats(events.payments)) == [
        ("A", "2022-01", 4, 3, 553 + 1002 + 76, 407, 9, 4, "JPY", "blue"),
        ("B", "2022-01", 2, 1, 10000, 10000, 0, 0, "JPY", None),
    ]


def test_missing_exchange_rate_is_reported_and_raises_in_strict_mode(events):
    assert collect_sorted_tuples(revenue.unrated_currencies(events.payments)) == [
        ("XXX", 1)
    ]
    with pytest.raises(PySparkException, match="No exchange rate for XXX"):
        revenue.with_yen(
            events.superchats, events.export.read("exchange_rates"), True
        ).collect()


def test_conflicting_exchange_rates_raise(spark, events):
    rates_df = create_df(
        spark, schemas.RAW_TABLES["exchange_rates"], [("JPY", 1.0), ("JPY", 2.0)]
    )
    with pytest.raises(PySparkException, match="Several exchange rates for JPY"):
        revenue.with_yen(events.superchats, rates_df).collect()


def test_panel_has_zeros_for_months_without_revenue_and_nulls_for_channels_without_stats(
    panel,
):
    assert collect_sorted_tuples(
        panel, "englishName", "period", "group", "totalSC", "sex", "language"
    ) == [
        ("Alpha", "2021-03", "English 1st", 0, "Female", "English"),
        ("Alpha", "2022-01", "English 1st", 1631, "Female", "English"),
        ("Beta", "2022-01", "No Group", 10000, "Female", "Japanese"),
        ("Beta", "2022-02", "No Group", 0, "Female", "Japanese"),
        ("Gamma", None, "Knights 1st", None, "Male", "Japanese"),
    ]


def test_rollup_sums_totals_averages_unique_chatters_and_keeps_latest_superchat_average(
    panel,
):
    columns = [
        "englishName",
        "chats",
        "uniqueChatters",
        "totalSC",
        "averageSC",
        "chatCountPerUser",
    ]
    assert collect_sorted_tuples(roster.talent_rollup(panel), *columns) == [
        ("Alpha", 6, 1.5, 1631, 407, 4.0),
        ("Beta", 2, 1.0, 10000, 0, 2.0),
        ("Gamma", 0, None, 0, None, None),
    ]


def test_standout_threshold_is_exclusive(panel):
    points_df = roster.population_points(panel, AGENCY, "2022-01", standout_chatters=1)
    assert collect_sorted_tuples(points_df, "cohort", "standout") == [
        ("English", True),
        ("Japanese", False),
    ]


def test_population_trend_matches_quadratic_least_squares_fit(spark, sample_dir):
    trend_df = talents.population_trend(spark, sample_dir)
    points_sql = f"SELECT * EXCLUDE (englishName, standout) FROM ({talents.POPULATION_POINTS_SQL})"

    assert_matches_sql(trend_df.select(trend_df.columns[:4]), points_sql, sample_dir)
    for _, cohort in trend_df.toPandas().groupby("cohort"):
        expected_fit = np.polynomial.Polynomial.fit(
            cohort.subscriptionCount, cohort.uniqueChatters, 2
        )
        np.testing.assert_allclose(
            cohort.fitted, expected_fit(cohort.subscriptionCount), rtol=1e-9
        )
        for coefficients in cohort[["intercept", "linear", "quadratic"]].to_numpy():
            np.testing.assert_allclose(
                coefficients, expected_fit.convert().coef, rtol=1e-9
            )
