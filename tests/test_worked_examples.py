"""Test queries against hand-computed results, covering ties, nulls and boundary values.

All events, names and messages are synthetic.
"""

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from chatledger.functions.times import HOUR, MINUTE, SECOND
from chatledger.queries.catalog import all_queries
from tests.builders import (
    at,
    ban,
    chat,
    deletion,
    superchat,
    collect_sorted_tuples,
    write_export,
)

OPEN, CLOSE = "￹", "￻"
DECEMBER, JANUARY, APRIL, JUNE = (
    f"{month}-01 00:00:00" for month in ("2021-12", "2022-01", "2022-04", "2022-06")
)
JPY_RATES = [("JPY", 1.0)]
COPYPASTA_TEXT = "twenty characters ok"


def hash_with_salt(text: str) -> str:
    return hashlib.sha1(f"{text}test-salt".encode()).hexdigest()


def build_viewer_chat(
    viewer: str = "u1", channel: str = "A", when=at(), **fields
) -> dict:
    return chat(
        authorChannelId=viewer, originChannelId=channel, timestamp=when, **fields
    )


def paid(
    amount: float, viewer: str = "u1", channel: str = "A", when=at(), **fields
) -> dict:
    return superchat(
        purchaseAmount=amount,
        authorChannelId=viewer,
        originChannelId=channel,
        timestamp=when,
        **fields,
    )


def build_channel_rows(*channels: tuple) -> list[dict]:
    """Build channel directory rows from (id, English name, group, affiliation, subscriber count) tuples."""
    keys = ["id", "english_name", "group", "org", "subscriber_count"]
    return [
        {"listIndex": n, "org": "Agency", **dict(zip(keys, channel))}
        for n, channel in enumerate(channels)
    ]


def to_object_id_prefix(when) -> str:
    return f"{int(when.timestamp()):08x}"


def build_chat_dump_rows(*ids: str) -> list[tuple]:
    return [
        (n, json.dumps(chat(id=id, timestamp={"$date": "2022-03-10T12:00:00Z"})))
        for n, id in enumerate(ids)
    ]


# Maps each query name to its (raw input tables, expected rows).
EXAMPLES = {}

EXAMPLES["first_bans"] = (
    {
        "raw_bans": [
            ban("a", timestamp=None),
            ban("a", originChannelId="b"),
            ban("a", originChannelId="Z"),
            ban("a", timestamp=at(ms=1)),
            *[ban("a", timestamp=None, originVideoId="v2")] * 2,
            ban(None),
        ]
    },
    [(at(), "a", "v1", "Z", 4), (None, "a", "v2", "A", 2)],
)
EXAMPLES["first_deletions"] = (
    {
        "raw_deletions": [
            deletion("x", retracted=None),
            deletion("x", retracted=True),
            deletion("x", originVideoId="v3"),
            deletion("x", originVideoId="v2"),
            deletion("y", timestamp=None),
            deletion("y", timestamp=at(ms=1), retracted=None),
            deletion("z", timestamp=None, retracted=True),
        ]
    },
    [
        (at(), "x", False, "v2", "A", 4),
        (at(ms=1), "y", None, "v1", "A", 2),
        (None, "z", True, "v1", "A", 1),
    ],
)
EXAMPLES["deletion_latency"] = (
    {
        "raw_chats": [
            *(chat(id=id) for id in "abcdef"),
            chat(id="d", timestamp=at(ms=20)),
        ],
        "raw_deletions": [
            *(
                deletion(id, timestamp=at(ms=delay))
                for id, delay in zip("abcdd", (-5, 10, 20, 30, 99))
            ),
            deletion("e", timestamp=None),
            deletion("f", retracted=None),
        ],
    },
    [("A", 4, 10, 30, 30)],
)
EXAMPLES["ban_context"] = (
    {
        "raw_chats": [
            chat(id=id, timestamp=at(ms=ms))
            for id, ms in zip("baacde", (0, 0, 0, -1, -2, 1))
        ],
        "raw_bans": [
            ban("u1"),
            ban("u1", timestamp=at(ms=5)),
            ban("u1", timestamp=None),
            ban("quiet"),
        ],
    },
    [
        ("u1", "v1", n, at(), at(ms=ms), id, "hi")
        for n, ms, id in ((1, 0, "a"), (2, 0, "b"), (3, -1, "c"))
    ],
)
EXAMPLES["ban_outcomes"] = (
    {
        "raw_chats": [
            build_viewer_chat(),
            build_viewer_chat(when=at(ms=1)),
            build_viewer_chat(channel="B"),
        ],
        "raw_bans": [
            ban("u1"),
            ban("u1", originVideoId="v2"),
            ban("u1", originChannelId="B"),
            ban("u1", originChannelId="C", timestamp=None),
        ],
    },
    [
        ("u1", "A", 2, at(), at(ms=1), "timeout", 2),
        ("u1", "B", 1, at(), None, "silent", 2),
    ],
)
EXAMPLES["moderated_terms"] = (
    {
        "raw_chats": [
            *(
                chat(id="bad", message=text)
                for text in ("Spam spam twice", "SPAM\ttwice", "spam")
            ),
            *(chat(message=text) for text in ("spam", "spam!", "", None)),
        ],
        "raw_deletions": [deletion("bad")],
    },
    [("spam", 3, 1, (3.5 / 0.5) / (1.5 / 2.5))],
)
EXAMPLES["spam_rings"] = (
    {
        "raw_chats": [
            build_viewer_chat("b", message="http://x.example"),
            build_viewer_chat("c", message="http://x.example\nhttps://y.example"),
            build_viewer_chat("a", message="see https://y.example"),
            build_viewer_chat("mod", message="http://x.example", isModerator=True),
            *[build_viewer_chat("lone", message="http://X.example")] * 2,
        ],
        "raw_bans": [ban("c", timestamp=None), ban("c"), ban("lone")],
    },
    [(viewer, "a", 3, 1) for viewer in "abc"],
)
EXAMPLES["superchat_tier_audit"] = (
    {
        "raw_superchats": [
            paid(500, id="floor", message="😀" * 150),
            paid(1000, id="over", message="x" * 151, color=None),
            paid(50_000, id="top", significance=7, color="red"),
            paid(1, id="foreign", currency="USD", message=None),
            *[paid(1, id="untiered", significance=None)] * 2,
        ]
    },
    [("over", "amount"), ("over", "color"), ("over", "length"), ("untiered", "tier")],
)
EXAMPLES["revenue_by_currency"] = (
    {
        "raw_superchats": [
            *[paid(100), paid(200), paid(0, channel="B")],
            *[paid(1, currency="USD"), paid(1, currency="usd")],
        ],
        "exchange_rates": [*JPY_RATES, ("USD", 100.5)],
    },
    [
        ("A", "JPY", 2, 1, 300, 0.75),
        ("A", "USD", 1, 1, 100, 0.25),
        ("A", "usd", 1, 1, None, None),
        ("B", "JPY", 1, 1, 0, None),
    ],
)
EXAMPLES["monthly_revenue_ranking"] = (
    {
        "raw_superchats": [
            paid(100, when=at(JANUARY, -1)),
            *(
                paid(yen, channel=channel, when=at(JANUARY))
                for channel, yen in zip("ABC", (150, 150, 10))
            ),
            paid(50),
        ],
        "raw_channels": build_channel_rows(("A", "Alpha")),
        "exchange_rates": JPY_RATES,
    },
    [
        ("A", "2021-12", "Alpha", 100, 1, 0, None, 100),
        ("A", "2022-01", "Alpha", 150, 1, 100, 0.5, 250),
        ("A", "2022-03", "Alpha", 50, 1, 0, None, 300),
        ("B", "2022-01", None, 150, 1, 0, None, 150),
        ("C", "2022-01", None, 10, 3, 0, None, 10),
    ],
)
EXAMPLES["top_supporters"] = (
    {
        "raw_superchats": [
            *(paid(0, v) for v in "abcdefghij"),
            paid(3, "z"),
            paid(4, "z"),
            paid(9, "a", currency="?"),
        ],
        "exchange_rates": JPY_RATES,
    },
    [
        ("A", 1, "z", 7, 2),
        *(("A", rank, viewer, 0, 1) for rank, viewer in enumerate("abcdefghi", 2)),
    ],
)
EXAMPLES["revenue_concentration"] = (
    {
        "raw_superchats": [
            *(paid(1, viewer) for viewer in "abcdefghij"),
            *[
                paid(5, "z"),
                paid(5, "z"),
                paid(0, "y"),
                paid(9, "x", currency="?"),
                paid(7, channel="B"),
            ],
        ],
        "exchange_rates": JPY_RATES,
    },
    [("A", 11, 20, 90 / 220, 11 / 20), ("B", 1, 7, 0.0, 1.0)],
)
EXAMPLES["superchat_yen_at_date"] = (
    {
        "raw_superchats": [
            paid(1, when=when, currency="USD", id="p")
            for when in (at(JANUARY, -1), at(JANUARY), at(APRIL, -1), at(JUNE))
        ],
        "dated_exchange_rates": [
            *(
                (id, "USD", date(2022, 1, 1), rate)
                for id, rate in enumerate((99.0, 100.5, None))
            ),
            (3, "USD", date(2022, 4, 1), 0.0),
            (4, "USD", None, 7.0),
            (5, "usd", date(2021, 1, 1), 7.0),
        ],
    },
    [
        (when, "p", "u1", "v1", "A", f"{when:%Y-%m}", 1.0, "USD", *conversion)
        for when, *conversion in [
            (at(JANUARY, -1), None, None, None),
            (at(JANUARY), date(2022, 1, 1), 100.5, 100),
            (at(APRIL, -1), date(2022, 1, 1), 100.5, 100),
            (at(JUNE), date(2022, 4, 1), 0.0, 0),
        ]
    ],
)
EXAMPLES["activity_by_hour"] = (
    {
        "raw_chats": [
            *(
                build_viewer_chat(when=at("2022-03-14 00:00:00", ms))
                for ms in (-1, 0, 0, HOUR - 1)
            ),
            build_viewer_chat(when=None),
        ]
    },
    [("A", 1, 0, 3, 1, 0.75), ("A", 7, 23, 1, 1, 0.25)],
)
EXAMPLES["affiliation_audience"] = (
    {
        "raw_chats": [
            build_viewer_chat(membership="new"),
            build_viewer_chat(channel="B"),
            build_viewer_chat(channel="C"),
            build_viewer_chat("u2", "C"),
        ],
        "raw_channels": build_channel_rows(("A", None, "One"), ("B", None, None)),
    },
    [
        ("affiliation", "2022-03", "Agency", "*", 2, 1, 1),
        ("affiliation", "2022-03", "Unlisted", "*", 2, 2, 0),
        ("all", "2022-03", "*", "*", 4, 2, 1),
        ("group", "2022-03", "Agency", "No Group", 1, 1, 0),
        ("group", "2022-03", "Agency", "One", 1, 1, 1),
        ("group", "2022-03", "Unlisted", "No Group", 2, 2, 0),
    ],
)
EXAMPLES["audience_migration"] = (
    {
        "raw_chats": [
            *(
                build_viewer_chat(channel=channel, when=at(JANUARY, -1))
                for channel in "aB"
            ),
            *(
                build_viewer_chat(channel=channel, when=at(JANUARY))
                for channel in "Baa"
            ),
            build_viewer_chat(channel="C"),
            build_viewer_chat(channel=None, when=at(APRIL)),
        ]
    },
    [("2022-01", "B", "a", 1)],
)
EXAMPLES["retention_cohorts"] = (
    {
        "raw_chats": [
            build_viewer_chat(when=at(DECEMBER)),
            build_viewer_chat("u2", when=at(JANUARY, -1)),
            build_viewer_chat(),
            build_viewer_chat(),
            build_viewer_chat("u3"),
            build_viewer_chat(None),
        ]
    },
    [
        ("A", "2021-12", 0, 2, 2, 1.0),
        ("A", "2021-12", 3, 1, 2, 0.5),
        ("A", "2022-03", 0, 1, 1, 1.0),
    ],
)
EXAMPLES["viewer_profiles"] = (
    {
        "raw_chats": [
            build_viewer_chat(channel="a"),
            build_viewer_chat(channel="B", membership="new"),
        ],
        "raw_superchats": [paid(5, when=at(ms=1)), paid(5, "payer", currency="?")],
        "raw_bans": [
            ban("u1"),
            ban("u1"),
            ban("u1", originVideoId="v2", timestamp=None),
            ban("stranger"),
        ],
        "exchange_rates": JPY_RATES,
    },
    [
        ("payer", at(), at(), 0, 0, None, False, 1, 0, 0),
        ("u1", at(), at(ms=1), 2, 2, "B", True, 1, 5, 2),
    ],
)
EXAMPLES["video_stats"] = (
    {
        "raw_chats": [build_viewer_chat(), build_viewer_chat(when=at(ms=1))],
        "raw_superchats": [paid(5, when=at(ms=-1)), paid(5, currency="?")],
        "raw_bans": [ban("u1"), ban("u1", timestamp=None)],
        "raw_deletions": [
            deletion("u1"),
            deletion("x", retracted=None, originVideoId="v2"),
        ],
        "exchange_rates": JPY_RATES,
    },
    [
        ("A", "v1", at(), at(ms=1), 2, 1, 2, 5, 1, 1),
        ("A", "v2", None, None, 0, 0, 0, 0, 0, 0),
    ],
)
EXAMPLES["script_mix"] = (
    {
        "raw_chats": [
            chat(message=text)
            for text in ("漢ヿ", "漢힣", "я一", "aя", "a", "Z", "ａ", "", None)
        ]
    },
    [
        ("A", "2022-03", script, chat_count, 1, chat_count / 8)
        for script, chat_count in {
            "cyrillic": 1,
            "han": 1,
            "hangul": 1,
            "kana": 1,
            "latin": 2,
            "other": 2,
        }.items()
    ],
)
EXAMPLES["custom_emoji_usage"] = (
    {
        "raw_chats": [
            *[chat(message=f"{OPEN}x{CLOSE}{OPEN}x{CLOSE}{OPEN}X{CLOSE}")] * 2,
            chat(message=f"{OPEN}two\nlines{CLOSE}{OPEN}{CLOSE}"),
            chat(message=f"{OPEN}x{CLOSE}", id=None),
        ]
    },
    [("A", "X", 2, 2, 1), ("A", "x", 4, 2, 1)],
)
EXAMPLES["chat_peaks"] = (
    {
        "raw_chats": [
            *(
                build_viewer_chat(when=at(ms=ms))
                for ms in (-1, 0, MINUTE, 8 * MINUTE, 9 * MINUTE - 1)
            ),
            build_viewer_chat(when=None),
        ]
    },
    [
        ("v1", 1, at(ms=8 * MINUTE), 2, 4.0),
        ("v1", 2, at(ms=-MINUTE), 1, 2.0),
        ("v1", 3, at(), 1, 2.0),
    ],
)
EXAMPLES["copy_paste_waves"] = (
    {
        "raw_chats": [
            *(
                build_viewer_chat(
                    viewer, when=at(ms=n * MINUTE), message=COPYPASTA_TEXT
                )
                for n, viewer in enumerate("abcde")
            ),
            build_viewer_chat("a", message=f" {COPYPASTA_TEXT.upper()} "),
            build_viewer_chat("f", when=at(ms=5 * MINUTE + 1), message=COPYPASTA_TEXT),
            *(
                build_viewer_chat(viewer, message=text)
                for viewer in "abcde"
                for text in (COPYPASTA_TEXT[1:], None)
            ),
        ]
    },
    [("v1", COPYPASTA_TEXT, at(), at(ms=4 * MINUTE), 6, 5)],
)
EXAMPLES["event_counts"] = (
    {
        "raw_chats": [
            *[build_viewer_chat(when=at(APRIL, -1))] * 2,
            chat(id=None),
            build_viewer_chat(when=at(APRIL)),
        ],
        "raw_superchats": [paid(1, when=at("2020-01-01 00:00:00"))],
        "raw_bans": [ban(None, timestamp=None)],
    },
    [
        ("bans", "none", 1, 1),
        ("chats", "2022-03", 3, 2),
        ("chats", "2022-04", 1, 1),
        ("superchats", "2020-01", 1, 1),
    ],
)
EXAMPLES["late_arrival_report"] = (
    {
        "raw_chats": [
            chat(_id=to_object_id_prefix(at(ms=lag)), timestamp=at(ms=999))
            for lag in (HOUR, HOUR + SECOND)
        ],
        "raw_bans": [
            ban("a", _id=to_object_id_prefix(at(APRIL)), timestamp=at(APRIL, -1)),
            ban("a", timestamp=None),
        ],
        "raw_deletions": [
            *[deletion(None, _id=to_object_id_prefix(at(ms=-5000)))] * 2,
            deletion("x", _id="not hex"),
        ],
    },
    [
        ("bans", "2022-03", 1, 0, 1, 1),
        ("chats", "2022-03", 2, 1, 0, 3601),
        ("deletions", "2022-03", 2, 0, 0, -5),
    ],
)
EXAMPLES["detect_membership_outages"] = (
    {
        "raw_chats": [
            *(build_viewer_chat(viewer) for viewer in [*"abcdefghi", None]),
            *(
                build_viewer_chat("j", when=at(ms=5 * HOUR), membership=badge)
                for badge in ["new", *[None] * 20]
            ),
            *(
                build_viewer_chat(when=at(ms=6 * HOUR), membership=badge)
                for badge in ["new", *[None] * 19]
            ),
            *(
                build_viewer_chat(viewer, when=at(ms=7 * HOUR))
                for viewer in "abcdefghi"
            ),
        ]
    },
    [(at(), at(ms=5 * HOUR), 10, 2, 31, 1)],
)
EXAMPLES["collector_coverage"] = (
    {
        "raw_chats": [
            *(chat(id=id) for id in "aab"),
            chat(id="c", timestamp=at(APRIL)),
            chat(id="d", message=None),
        ],
        "chat_dump": build_chat_dump_rows("c", "d", "d"),
    },
    [("2022-03", 3, 2, 1, 5.0, 0.6)],
)
EXAMPLES["exchange_rate_audit"] = (
    {
        "raw_superchats": [
            *(paid(yen) for yen in (124, 124, 125, 4000)),
            *[
                paid(4001, currency="UP"),
                paid(1, currency="NIL"),
                paid(1, currency="?"),
                paid(1, significance=None),
            ],
        ],
        "exchange_rates": [*JPY_RATES, ("UP", 1.0), ("NIL", 0.0)],
    },
    [
        ("?", None, 1, 0, 0, "missing"),
        ("JPY", 1.0, 4, 2, 0, "plausible"),
        ("NIL", 0.0, 1, 1, 0, "too_low"),
        ("UP", 1.0, 1, 0, 1, "too_high"),
    ],
)
EXAMPLES["reidentification_risk"] = (
    {
        "raw_chats": [
            *(
                build_viewer_chat(viewer, when=at(ms=ms))
                for viewer, ms in zip("aabcde", (0, 0, 999, SECOND, MINUTE, HOUR))
            ),
            build_viewer_chat("f", message="long"),
            build_viewer_chat("g", message=None),
        ]
    },
    [
        ("2022-03", granularity, 7, *at_risk_counts)
        for granularity, *at_risk_counts in [
            ("day", 1, 1),
            ("hour", 2, 2),
            ("millisecond", 7, 6),
            ("minute", 3, 3),
            ("second", 4, 4),
        ]
    ],
)
EXAMPLES["public_chat_stats"] = (
    {
        "raw_chats": [
            build_viewer_chat(when=at("2022-01-20 23:47:21.029", ms), membership="new")
            for ms in (-1, 0, 0)
        ],
        "raw_bans": [
            *[ban("u1", timestamp=at(JANUARY))] * 2,
            ban("u2", timestamp=at(JANUARY, -1)),
        ],
        "raw_deletions": [
            deletion("x", timestamp=at(JANUARY)),
            deletion("y", timestamp=None),
        ],
    },
    [("A", "2022-01", 3, 1, 1, 1, 1, 1)],
)
EXAMPLES["publish_linkable_chats"] = (
    {
        "raw_chats": [
            chat(id="x", timestamp=at(ms=-1), message=f"😀{OPEN}wave{CLOSE}é"),
            chat(id="y", message=""),
        ],
        "raw_deletions": [
            deletion("x", timestamp=None),
            deletion("x"),
            deletion("y", retracted=None),
        ],
    },
    [
        (
            at(ms=-MINUTE),
            hash_with_salt("x"),
            hash_with_salt("u1"),
            "v1",
            "A",
            False,
            4,
            True,
        ),
        (at(), hash_with_salt("y"), hash_with_salt("u1"), "v1", "A", False, 0, False),
    ],
)
EXAMPLES["publish_standard_superchats"] = (
    {
        "raw_superchats": [
            superchat(message=text) for text in (None, "", f" 😀{OPEN}wave{CLOSE}")
        ]
    },
    [
        (at(), 500.0, "JPY", 3, hash_with_salt("u1"), "v1", "A", length, "2022-03")
        for length in (0, 0, 3)
    ],
)
EXAMPLES["publish_standard_deletions"] = (
    {
        "raw_deletions": [
            *[deletion("x", timestamp=at(ms=1.9))] * 2,
            deletion("", timestamp=None, retracted=None),
            deletion(None),
        ]
    },
    [*[(at(ms=1), "x", False, "v1", "A")] * 2, (None, "", None, "v1", "A")],
)
EXAMPLES["ingest_channel_pages"] = (
    {
        "channel_pages": [
            (0, 0, '[{"id": "cut off"}'),
            (
                1,
                0,
                '[{"id": "a", "x": 1, "x": 2, "name": "\\u00c4", "video_count": 999999999}, {"id": "a"}, 7]',
            ),
            (
                2,
                0,
                '[{"id": "a", "name": "later"}, {"id": "b", "org": "", "subscriber_count": "1000000000"}]',
            ),
            (3, 0, json.dumps([json.dumps({"id": "only text"}), {"id": None}])),
        ]
    },
    [
        ("a", "Ä", "Ä", "Independents", None, 0, 999_999_999, None),
        ("b", None, None, "Independents", None, 0, 0, None),
    ],
)
_CHANNEL_TABLES = {
    "raw_channels": build_channel_rows(
        ("A", "b", "One", "Agency", "7"),
        ("B", "Z", "One"),
        ("C", "Quiet", "One"),
        ("D", "Lone", None),
        ("0", "Gone", "INACTIVE"),
    ),
    "raw_chats": [
        build_viewer_chat(),
        *(build_viewer_chat(viewer, when=at(JUNE)) for viewer in "abc"),
        build_viewer_chat("a", "B"),
        build_viewer_chat("b", "B"),
    ],
}
EXAMPLES["top_talent_per_group"] = _CHANNEL_TABLES, [
    ("No Group", "Lone", None, 0),
    ("One", "Z", 2.0, 0),
]
EXAMPLES["preview_panel"] = (
    {
        **_CHANNEL_TABLES,
        "raw_chats": [
            *_CHANNEL_TABLES["raw_chats"],
            build_viewer_chat(channel="D", when=at(JUNE)),
            build_viewer_chat(channel="D"),
        ],
    },
    [
        (1, "A", "2022-03", "b", "One", 1, 1, 0),
        (2, "A", "2022-06", "b", "One", 3, 3, 0),
        (3, "B", "2022-03", "Z", "One", 2, 2, 0),
        (4, "C", None, "Quiet", "One", None, None, None),
        (5, "D", "2022-03", "Lone", "No Group", 1, 1, 0),
    ],
)
EXAMPLES["analyze_elements_edition"] = (
    {
        "raw_channels": build_channel_rows(
            *(
                (id, ' a, "twin"\n', "English", "Agency", subscriber_count)
                for id, subscriber_count in zip("ABC", "123")
            ),
            ("D", None, None),
        ),
        "raw_chats": [
            build_viewer_chat(),
            *(
                build_viewer_chat(viewer, channel, at(JUNE))
                for viewer, channel in zip("aabab", "ABBCC")
            ),
        ],
    },
    [
        *(
            (
                id,
                "English",
                ' a, "twin"\n',
                "English",
                months,
                6,
                0,
                4.0,
                chatters,
                False,
                float(chatters),
            )
            for id, months, chatters in [("A", 2, 1), ("B", 1, 2), ("C", 1, 2)]
        ),
        ("D", "none", None, "Japanese", 0, *[None] * 6),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since a single small query underutilizes the available cores."""
    selected = [
        item.callspec.id
        for item in request.session.items
        if item.module is request.module
    ]
    export_dirs = {
        name: write_export(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in selected
    }
    queries = all_queries()
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda n: collect_sorted_tuples(queries[n](spark, export_dirs[n])), name
            )
            for name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXAMPLES[name][1]
    ]
    assert results[name].result() == expected
