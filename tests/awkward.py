"""An edge-case export sampled from small value sets to force key collisions, ties and boundary values.

All data is synthetic, including the spam and the deliberately malformed JSON.
"""

import json
import random
from datetime import date, timedelta

from chatledger.functions.money import TIERS
from chatledger.functions.times import DAY, HOUR, MINUTE
from tests.builders import at

OPEN, CLOSE = chr(0xFFF9), chr(0xFFFB)

CHANNELS = ["A", "a", "B", "C", "D", "", 'x,"y"', "ｚ", "😀"]
VIEWERS = ["", "U1", "ｕ", "😀", *(f"u{index}" for index in range(12))]
BADGES = [None, None, "new", "1 year", "unknown", "non-member", ""]
COPYPASTA_TEXT = "This long line gets pasted a lot"
MESSAGES = [
    "",
    "  ",
    "Hi",
    " hi ",
    "hi\tthere\r\nHI",
    "ｈｉ 😀",
    "漢字とかな",
    "한글 漢",
    "漢 Привет",
    "Привет hi",
    f"a{OPEN}x{CLOSE}b{OPEN}x{CLOSE}{OPEN}X\r{CLOSE}",
    f"{OPEN}{CLOSE}{CLOSE}{OPEN}two\nlines{CLOSE}{OPEN}unclosed",
    COPYPASTA_TEXT,
]
BASE_TIMESTAMPS = [
    "2021-01-15 05:15:33.293",
    "2021-03-01 00:00:00",
    "2021-03-13 21:23:14",
    "2021-10-05 10:00:00",
    "2022-01-01 00:00:00",
    "2022-01-20 23:47:21.029",
    "2022-01-22 06:07:07.305",
    "2022-05-01 00:00:00",
    "2022-06-01 00:00:00",
    "2022-07-01 00:00:00",
    "2023-01-01 00:00:00",
]
TIME_OFFSETS = [
    0,
    0,
    -1,
    1,
    -MINUTE,
    MINUTE,
    MINUTE + 1,
    31 * MINUTE + 1,
    HOUR,
    HOUR + 1,
    7 * DAY,
    27 * DAY,
]
AMOUNTS = [
    1.0,
    3.0,
    4.99,
    0.0,
    -5.0,
    199.0,
    200.0,
    50000.0,
    50001.0,
    1e30,
    1e300,
    float("nan"),
]
MESSAGE_RUNS = [
    {"text": "thanks "},
    {"text": "", "emoji": {"emojiId": "ignored"}},
    {"emoji": {"emojiId": "🎉"}},
    {"emoji": {"emojiId": "custom", "isCustomEmoji": False}},
    {"emoji": {"isCustomEmoji": True}},
]


class _RandomDataGenerator(random.Random):
    def pick(self, values: list):
        """Return a random value, or None with 3% probability."""
        return None if self.random() < 0.03 else self.choice(values)

    def event(self, **fields) -> dict:
        event_time = at(self.choice(BASE_TIMESTAMPS), self.choice(TIME_OFFSETS))
        ingestion_time = int(event_time.timestamp()) + self.choice(
            [0, -5, 3600, 3601, 45 * 86400]
        )
        return {
            "_id": f"{ingestion_time:08x}{self.getrandbits(64):016x}",
            "timestamp": self.pick(
                [event_time, event_time + timedelta(microseconds=999)]
            ),
            "originVideoId": self.pick(["v1", "v2", "V1", ""]),
            "originChannelId": self.pick(CHANNELS),
            **fields,
        }

    def chat_id(self) -> str | None:
        return self.pick([f"c{self.randrange(150)}"] * 20 + [""])

    def message(self, **fields) -> dict:
        author = {
            "authorName": self.pick(["Ann", ""]),
            "authorChannelId": self.pick(VIEWERS),
        }
        return self.event(
            **{"id": self.chat_id(), "message": self.pick(MESSAGES), **author, **fields}
        )

    def chat(self, **fields) -> dict:
        roles = {
            role: self.pick([False] * 5 + [True])
            for role in ("isModerator", "isVerified", "isOwner")
        }
        return self.message(**{"membership": self.choice(BADGES), **roles, **fields})

    def payment(self) -> dict:
        tier = self.choice(TIERS)
        return self.message(
            purchaseAmount=self.pick(AMOUNTS),
            currency=self.pick(
                ["JPY", "JPY", "USD", "HUF", "usd", "$", "CA$", "$ ", ""]
            ),
            color=self.pick([tier.color, tier.color, "Red", "", None]),
            significance=self.pick([tier.significance] * 5 + [0, 127, 128]),
            headerBackgroundColor=self.pick([tier.header_code] * 9 + ["0"]),
            runs=self.pick(
                [[self.pick(MESSAGE_RUNS * 4 + [{}]) for _ in range(self.randrange(4))]]
            ),
        )

    def ban(self) -> dict:
        return self.event(channelId=self.pick([*VIEWERS, "lurker"]))

    def deletion(self) -> dict:
        return self.event(
            targetId=self.chat_id(), retracted=self.pick([False, False, True])
        )

    def listing(self) -> dict:
        return {
            "id": self.pick([*CHANNELS, "quiet", "quieter"]),
            "name": self.pick([' a, "b"\\ ', "two\r\nlines", "#名前", ""]),
            "english_name": self.pick(["Velmira", "Twin", "Twin", ""]),
            "org": self.pick(["Agency"] * 8 + ["agency", ""]),
            "group": self.pick(
                [
                    "English Indonesia",
                    "Knights English",
                    "Indonesia 1",
                    "*",
                    "",
                    "INACTIVE",
                ]
            ),
            "subscriber_count": self.pick(
                ["0", "007", "5000", "4000000", "1234567890", "12\n", "-3"]
            ),
            "video_count": self.pick(["12", "１２", ""]),
            "photo": self.pick(["https://img.example/1.png", ""]),
        }

    def dump_line(self) -> str | None:
        document = self.chat(id=f"c{self.randrange(300)}")
        if document["timestamp"]:
            precision = self.choice(["seconds", "milliseconds"])
            iso_timestamp = (
                document["timestamp"]
                .isoformat(timespec=precision)
                .replace("+00:00", "Z")
            )
            document["timestamp"] = {
                "$date": self.choice([iso_timestamp] * 9 + ["2022-02-30T00:00:00Z"])
            }
        document[self.choice([*document, "membership", "extra"])] = self.choice(
            [None, 7, ["hi"], "[1]"]
        )
        document.pop(
            self.choice(["membership", "authorName", "isOwner", "extra"]), None
        )
        line = json.dumps(document, ensure_ascii=self.random() < 0.5)
        return self.pick(
            [line] * 12 + [line[:-1], f"{line} x", f"[{line}]", "", "null"]
        )

    def quote(self) -> tuple:
        day = date.fromisoformat(self.choice(BASE_TIMESTAMPS[2:-1])[:10])
        return (
            self.pick(["JPY", "USD", "usd"]),
            self.pick([day]),
            self.pick([0.0, 0.5, 120.5, None]),
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate edge-case rows for every raw table."""
    rng = _RandomDataGenerator(seed)
    video_fields = {"originVideoId": "v1", "originChannelId": "A"}
    chats = [rng.chat() for _ in range(1200)]
    # Several viewers flooding one video across a month boundary.
    chats += [
        rng.chat(
            timestamp=at("2022-05-31 23:52:00", 10_000 * rng.randrange(100)),
            authorChannelId=rng.choice(VIEWERS[:6]),
            message=rng.choice([COPYPASTA_TEXT, f" {COPYPASTA_TEXT.upper()} "]),
            **video_fields,
        )
        for _ in range(250)
    ]
    # Hours with no membership badges, and a chain of viewers connected by shared URLs.
    chats += [
        rng.chat(timestamp=at("2021-08-01 00:00:00", n * HOUR), membership=None)
        for n in range(40)
    ]
    chats += [
        rng.chat(
            authorChannelId=f"u{n}",
            message=f"http://spam.example/{n}\thttp://spam.example/{n + 1}",
        )
        for n in range(30)
    ]
    # Near duplicates of the copypasta, with ids that no deletion targets.
    chats += [
        rng.chat(id=f"variant{suffix}", message=COPYPASTA_TEXT.upper() + suffix)
        for suffix in ("😀", "\n", " and on")
    ]
    # A video that starts after all the others.
    chats += [
        rng.chat(timestamp=at(BASE_TIMESTAMPS[-1]), originVideoId="last")
        for _ in range(5)
    ]
    video_counts = (3, 3.0, -1, 10**10)
    pages = [
        json.dumps([rng.listing(), 7, {**rng.listing(), "video_count": n}])
        for n in video_counts
    ]
    return {
        "raw_chats": rng.with_copies([*chats, rng.chat(_id="not hex")]),
        "raw_superchats": rng.with_copies([rng.payment() for _ in range(300)]),
        "legacy_superchats": rng.with_copies([rng.payment() for _ in range(200)]),
        "raw_bans": rng.with_copies([rng.ban() for _ in range(90)]),
        "raw_deletions": rng.with_copies([rng.deletion() for _ in range(200)]),
        "chat_dump": [(3 * index, rng.dump_line()) for index in range(400)],
        "raw_channels": [
            {"listIndex": 30 - index, **rng.listing()} for index in range(30)
        ],
        "channel_pages": [
            (n, 0, body)
            for n, body in enumerate([pages[0][:-1], *pages, "{}", "[]", None])
        ],
        "excluded_channels": [("D", "official")],
        "exchange_rates": [("JPY", 1.0), ("USD", 120.5), ("HUF", 0.0)],
        "dated_exchange_rates": [(index, *rng.quote()) for index in range(30)],
        "erasure_requests": list(
            enumerate(["u1", "u1", "u2 ", "", "😀", "nobody", None])
        ),
    }
