"""Tests for normalisation against hand-computed expected results."""

import json

import pytest
from pyspark.sql import functions as F

from chatledger import schemas
from chatledger.functions import money, text
from chatledger.plans import normalize
from chatledger.plans.standard import PrivacyConfig, standard_chats
from tests.awkward import CLOSE, OPEN
from tests.builders import at, ban, chat, create_df, superchat, collect_sorted_tuples

EMOJI_PLACEHOLDER = text.EMOJI_PLACEHOLDER


def evaluate(spark, column_fn, data_type: str, values: list) -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_outages_mask_membership_over_half_open_intervals(spark):
    cases = [
        ("2021-03-13 21:23:13.999", "1 year", "unknown", None),
        ("2021-03-13 21:23:14.000", "1 year", "1 year", True),
        ("2022-01-20 23:47:21.028", None, "non-member", False),
        ("2022-01-20 23:47:21.029", "new", "unknown", None),
        ("2022-01-22 06:07:07.304", None, "unknown", None),
        ("2022-01-22 06:07:07.305", "new", "new", True),
    ]
    raw_rows = [
        chat(timestamp=at(time), membership=membership)
        for time, membership, _, _ in cases
    ]
    chats_df = normalize.normalize_chats(
        create_df(spark, schemas.RAW_CHATS, raw_rows)
    ).accepted
    standard_df = standard_chats(chats_df, PrivacyConfig("made-up salt"))

    assert collect_sorted_tuples(chats_df, "timestamp", "membership") == [
        (at(case[0]), case[2]) for case in cases
    ]
    assert collect_sorted_tuples(standard_df, "timestamp", "isMember") == [
        (at(case[0]), case[3]) for case in cases
    ]


def test_periods_are_utc_months_and_timestamps_are_truncated_to_milliseconds(spark):
    raw_rows = [
        chat(timestamp=at(time))
        for time in ("2022-01-31 23:59:59.999999", "2022-02-01 00:00:00")
    ]
    chats_df = normalize.normalize_chats(
        create_df(spark, schemas.RAW_CHATS, raw_rows)
    ).accepted
    assert collect_sorted_tuples(chats_df, "timestamp", "period") == [
        (at("2022-01-31 23:59:59.999"), "2022-01"),
        (at("2022-02-01 00:00:00"), "2022-02"),
    ]


def test_rejected_chats_report_first_failed_check(spark):
    before_coverage = at("2021-01-15 05:15:33.292")
    raw_rows = [
        chat(id="a", authorChannelId=None, message=None),
        chat(id="b", message=None, timestamp=before_coverage),
        chat(id="c", timestamp=before_coverage),
        chat(id="", message="", timestamp=at("2021-01-15 05:15:33.293")),
    ]
    accepted_df, rejected_df = normalize.normalize_chats(
        create_df(spark, schemas.RAW_CHATS, raw_rows)
    )

    assert collect_sorted_tuples(accepted_df, "id", "body") == [("", "")]
    assert dict(collect_sorted_tuples(rejected_df, "id", "reason")) == {
        "a": "missing_field",
        "b": "no_message",
        "c": "before_coverage",
    }


def test_coverage_is_configurable(spark):
    raw_df = create_df(
        spark,
        schemas.RAW_CHATS,
        [chat(timestamp=at("2020-01-01 00:00:00"), membership="new")],
    )
    coverage = normalize.Coverage(
        chats_from="2019-01-01 00:00:00", membership_outages=()
    )
    assert collect_sorted_tuples(
        normalize.normalize_chats(raw_df, coverage).accepted, "membership"
    ) == [("new",)]


def test_superchats_require_finite_float32_amount_but_allow_empty_message(spark):
    raw_rows = [
        superchat(id="a", message="", purchaseAmount=-0.5, significance=128),
        superchat(id="b", message=" ", purchaseAmount=16777217.0),
        *[
            superchat(purchaseAmount=amount)
            for amount in (1e39, float("-inf"), float("nan"))
        ],
    ]
    accepted_df, rejected_df = normalize.normalize_superchats(
        create_df(spark, schemas.RAW_SUPERCHATS, raw_rows)
    )

    assert collect_sorted_tuples(
        accepted_df, "id", "body", "amount", "significance"
    ) == [
        ("a", None, -0.5, None),
        ("b", " ", 16777216.0, 3),
    ]
    assert collect_sorted_tuples(rejected_df, "reason") == [("bad_amount",)] * 3


def test_raw_ban_channel_id_maps_to_author_channel_id(spark):
    raw_df = create_df(spark, schemas.RAW_BANS, [ban("u7", timestamp=None)])
    assert collect_sorted_tuples(normalize.normalize_bans(raw_df).accepted) == [
        (None, "u7", "v1", "A")
    ]


def test_scrub_custom_emoji_replaces_only_valid_spans(spark):
    cases = {
        f"a{OPEN}x{CLOSE}b{OPEN}y{CLOSE}": f"a{EMOJI_PLACEHOLDER}b{EMOJI_PLACEHOLDER}",
        f"{OPEN}x\r{chr(0x2028)}{CLOSE}": EMOJI_PLACEHOLDER,
        f"{OPEN}{OPEN}x{CLOSE}{CLOSE}": f"{EMOJI_PLACEHOLDER}{CLOSE}",
        **{
            unchanged: unchanged
            for unchanged in (
                f"{OPEN}{CLOSE}",
                f"{OPEN}x\n{CLOSE}",
                f"{OPEN}x",
                "",
                None,
            )
        },
    }
    assert evaluate(spark, text.scrub_custom_emoji, "string", list(cases)) == list(
        cases.values()
    )


def test_message_runs_are_flattened_and_validated(spark):
    custom_emoji = {"emoji": {"emojiId": "x", "isCustomEmoji": False}}
    mixed_runs = [{"text": "hi "}, custom_emoji, {"emoji": {"emojiId": "y"}}]
    messages = [mixed_runs, [], None, [{"text": "a"}, {}], [None]]
    runs_type = schemas.LEGACY_SUPERCHATS["runs"]

    assert evaluate(spark, text.flatten_runs, runs_type, messages) == [
        f"hi {EMOJI_PLACEHOLDER}y",
        "",
        None,
        None,
        None,
    ]
    assert evaluate(spark, text.runs_are_valid, runs_type, messages) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_currency_symbols_map_to_codes_only_on_exact_match(spark):
    cases = {
        "$": "USD",
        "CA$": "CAD",
        "¥": "JPY",
        "￥": "￥",
        "$ ": "$ ",
        "SEK": "SEK",
        None: None,
    }
    assert evaluate(spark, money.currency_code, "string", list(cases)) == list(
        cases.values()
    )


def test_header_codes_map_to_colour_significance_and_impact(spark):
    def decode(code):
        significance = money.header_to_significance(code)
        return F.struct(
            significance,
            *[money.get_tier_field(significance, name) for name in ("color", "impact")],
        )

    decoded = evaluate(
        spark, decode, "string", ["4279592384", "4294947584", "4291821568", "1"]
    )
    assert decoded == [
        (1, "blue", 1),
        (4, "yellow", 10),
        (7, "red", 100),
        (None, None, None),
    ]


def dump_line(**fields) -> str:
    return json.dumps(
        chat(**{"timestamp": {"$date": "2022-03-10T12:00:00Z"}, **fields})
    )


def test_chat_dump_distinguishes_missing_from_null_membership(spark):
    lines = [
        dump_line(),
        dump_line(membership=None),
        dump_line(membership=3),
        dump_line(membership="new"),
    ]
    df = normalize.normalize_chat_dump(
        create_df(spark, schemas.CHAT_DUMP, list(enumerate(lines)))
    ).accepted

    assert collect_sorted_tuples(df, "lineId", "membership") == [
        (0, "non-member"),
        (1, None),
        (2, None),
        (3, "new"),
    ]
    assert (
        standard_chats(df, PrivacyConfig("made-up salt")).filter("isMember").count()
        == 3
    )


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    ("line", "reason"),
    [
        (dump_line()[:-1], "malformed_json"),
        (dump_line() + dump_line(), "malformed_json"),
        (dump_line() + ', "more": 1', "malformed_json"),
        (dump_line().replace('"', "'"), "malformed_json"),
        (f"[{dump_line()}]", "malformed_json"),
        (None, "malformed_json"),
        (dump_line(timestamp={"$date": "2022-03-10"}), "bad_timestamp"),
        (dump_line(timestamp="2022-03-10T12:00:00Z"), "bad_timestamp"),
        (dump_line(id=7), "missing_field"),
        (dump_line(message=["hi"]), "no_message"),
        (dump_line(message='["hi"]', isOwner="true"), None),
        (dump_line(timestamp={"$date": "2022-03-10T21:00:00.5+09:00"}), None),
    ],
    ids=range(12),
)
def test_dump_lines_are_strictly_validated(spark, line, reason):
    accepted_df, rejected_df = normalize.normalize_chat_dump(
        create_df(spark, schemas.CHAT_DUMP, [(1, line)])
    )
    assert collect_sorted_tuples(rejected_df, "line", "reason") == (
        [(line, reason)] if reason else []
    )
    assert collect_sorted_tuples(accepted_df, "isOwner") == (
        [] if reason else [(None,)]
    )
