"""Schemas for all input and output tables, defined as ordered column-to-type mappings.

``channelId`` identifies the broadcaster, ``videoId`` one of its streams and ``authorChannelId`` a viewer.
``period`` is a UTC calendar month in yyyy-MM format.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def without_period(schema: Schema) -> Schema:
    """Return the schema without ``period``, which monthly tables store in the file path."""
    return {name: dtype for name, dtype in schema.items() if name != "period"}


_DOCUMENT_FIELDS = {"_id": "string", "timestamp": "timestamp"}
_AUTHOR_FIELDS = {"id": "string", "authorName": "string", "authorChannelId": "string"}
_ROLE_FIELDS = {"isModerator": "boolean", "isVerified": "boolean", "isOwner": "boolean"}
_ORIGIN_FIELDS = {"originVideoId": "string", "originChannelId": "string"}
_STREAM_FIELDS = {"videoId": "string", "channelId": "string"}

# Raw tables, as collected.

RAW_CHATS = {
    **_DOCUMENT_FIELDS,
    **_AUTHOR_FIELDS,
    "message": "string",
    "membership": "string",
    **_ROLE_FIELDS,
    **_ORIGIN_FIELDS,
}
RAW_SUPERCHATS = {
    **_DOCUMENT_FIELDS,
    **_AUTHOR_FIELDS,
    "message": "string",
    "purchaseAmount": "double",
    "currency": "string",
    "color": "string",
    "significance": "int",
    **_ORIGIN_FIELDS,
}
RAW_BANS = {**_DOCUMENT_FIELDS, "channelId": "string", **_ORIGIN_FIELDS}
RAW_DELETIONS = {
    **_DOCUMENT_FIELDS,
    "targetId": "string",
    "retracted": "boolean",
    **_ORIGIN_FIELDS,
}
LEGACY_SUPERCHATS = {
    **_DOCUMENT_FIELDS,
    **_AUTHOR_FIELDS,
    "runs": "array<struct<text:string,emoji:struct<emojiId:string,isCustomEmoji:boolean>>>",
    "purchaseAmount": "double",
    "currency": "string",
    "headerBackgroundColor": "string",
    **_ORIGIN_FIELDS,
}
CHAT_DUMP = {"lineId": "bigint", "line": "string"}
CHANNEL_LISTING = {
    "id": "string",
    "name": "string",
    "english_name": "string",
    "org": "string",
    "group": "string",
    "subscriber_count": "string",
    "video_count": "string",
    "photo": "string",
}
CHANNEL_PAGES = {"fetchId": "bigint", "pageOffset": "int", "body": "string"}

RAW_TABLES = {
    "raw_chats": RAW_CHATS,
    "raw_superchats": RAW_SUPERCHATS,
    "raw_bans": RAW_BANS,
    "raw_deletions": RAW_DELETIONS,
    "legacy_superchats": LEGACY_SUPERCHATS,
    "chat_dump": CHAT_DUMP,
    "raw_channels": {"listIndex": "bigint", **CHANNEL_LISTING},
    "channel_pages": CHANNEL_PAGES,
    "excluded_channels": {"channelId": "string", "reason": "string"},
    "exchange_rates": {"currency": "string", "rate": "double"},
    "dated_exchange_rates": {
        "rateId": "bigint",
        "currency": "string",
        "validFrom": "date",
        "rate": "double",
    },
    "erasure_requests": {
        "requestId": "bigint",
        "authorChannelId": "string",
        "requestedAt": "timestamp",
    },
}

# The Complete edition: private, with names and message text.

CHATS = {
    "timestamp": "timestamp",
    **_AUTHOR_FIELDS,
    "body": "string",
    "membership": "string",
    **_ROLE_FIELDS,
    **_STREAM_FIELDS,
    "period": "string",
}
SUPERCHATS = {
    "timestamp": "timestamp",
    **_AUTHOR_FIELDS,
    "body": "string",
    "amount": "float",
    "currency": "string",
    "color": "string",
    "significance": "tinyint",
    **_STREAM_FIELDS,
    "period": "string",
}
BANS = {"timestamp": "timestamp", "authorChannelId": "string", **_STREAM_FIELDS}
DELETIONS = {
    "timestamp": "timestamp",
    "id": "string",
    "retracted": "boolean",
    **_STREAM_FIELDS,
}
# Lineage columns identifying each chat's source document or dump line. Stored but never published.
CHAT_LINEAGE = {"_id": "string", "lineId": "bigint"}

# The Standard edition: public and pseudonymised. Ban and deletion events use the Complete schemas.

STANDARD_CHATS = {
    "timestamp": "timestamp",
    "authorChannelId": "string",
    **_STREAM_FIELDS,
    "isMember": "boolean",
    "bodyLength": "int",
    "period": "string",
}
LINKABLE_CHATS = {"timestamp": "timestamp", "id": "string", **STANDARD_CHATS}
STANDARD_SUPERCHATS = {
    "timestamp": "timestamp",
    "amount": "float",
    "currency": "string",
    "significance": "tinyint",
    "authorChannelId": "string",
    **_STREAM_FIELDS,
    "bodylength": "bigint",
    "period": "string",
}

# The Elements edition: the channel index and monthly statistics.

CHANNELS = {
    "channelId": "string",
    "name": "string",
    "englishName": "string",
    "affiliation": "string",
    "group": "string",
    "subscriptionCount": "int",
    "videoCount": "int",
    "photo": "string",
}
CHAT_STATS = {
    "channelId": "string",
    "period": "string",
    "chats": "bigint",
    "memberChats": "bigint",
    "uniqueChatters": "bigint",
    "uniqueMembers": "bigint",
    "bannedChatters": "bigint",
    "deletedChats": "bigint",
}
SUPERCHAT_STATS = {
    "channelId": "string",
    "period": "string",
    "superChats": "bigint",
    "uniqueSuperChatters": "bigint",
    "totalSC": "bigint",
    "averageSC": "bigint",
    "totalMessageLength": "bigint",
    "averageMessageLength": "bigint",
    "mostFrequentCurrency": "string",
    "mostFrequentColor": "string",
}
