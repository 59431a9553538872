"""Column expressions for message text. Lengths and positions are in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A custom emoji is stored as a label between two Unicode annotation characters, and published as U+FFFD.
CUSTOM_EMOJI_PATTERN = "\ufff9([^\n]+?)\ufffb"
EMOJI_PLACEHOLDER = "\ufffd"

# Unicode scripts in priority order: kana comes before han because Japanese mixes the two.
SCRIPT_PATTERNS = {
    "kana": "[\u3040-\u30ff]",
    "hangul": "[\uac00-\ud7a3]",
    "han": "[\u4e00-\u9fff]",
    "cyrillic": "[\u0400-\u04ff]",
    "latin": "[A-Za-z]",
}

_NON_WHITESPACE_PATTERN = "[^ \t\n\r]"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, preserving whitespace-only strings."""
    return F.when(text != "", text)


def may_have_custom_emoji(message: Column) -> Column:
    """Check for the closing emoji delimiter, a cheap prefilter that avoids the regex for most messages."""
    return message.contains(CUSTOM_EMOJI_PATTERN[-1])


def scrub_custom_emoji(message: Column) -> Column:
    """Replace each custom emoji, whose label is channel-specific, with a single placeholder."""
    scrubbed = F.regexp_replace(message, CUSTOM_EMOJI_PATTERN, EMOJI_PLACEHOLDER)
    return F.when(may_have_custom_emoji(message), scrubbed).otherwise(message)


def extract_custom_emoji_labels(message: Column | str) -> Column:
    """Extract the labels that ``scrub_custom_emoji`` removes, in order."""
    return F.regexp_extract_all(message, F.lit(CUSTOM_EMOJI_PATTERN), 1)


def runs_are_valid(runs: Column | str) -> Column:
    """Check whether every run (message segment) is text or an emoji. A null message is valid."""
    return F.coalesce(
        F.forall(runs, lambda run: _message_run_to_text(run).isNotNull()), F.lit(True)
    )


def flatten_runs(runs: Column | str) -> Column:
    """Concatenate message runs into plain text, or return null if any run is invalid."""
    return F.when(
        runs_are_valid(runs), F.array_join(F.transform(runs, _message_run_to_text), "")
    )


def body_length(body: Column | str) -> Column:
    """Return the length of a message, or 0 if it is null."""
    return F.coalesce(F.length(body), F.lit(0))


def normalize_body(body: Column | str) -> Column:
    """Trim and lowercase a message for duplicate detection."""
    return F.lower(F.trim(body))


def terms(body: Column | str) -> Column:
    """Split a message on whitespace into distinct lowercase tokens, keeping punctuation."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(body), F.lit(f"{_NON_WHITESPACE_PATTERN}+"), 0)
    )


def links(body: Column | str) -> Column:
    """Extract the URLs from a message, in order."""
    return F.regexp_extract_all(body, F.lit(f"https?://{_NON_WHITESPACE_PATTERN}*"), 0)


def shingles(text: Column | str, width: int) -> Column:
    """Extract the distinct character n-grams of length ``width`` in a single pass."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{width}}}))."), 1)
    )


def detect_script(body: Column) -> Column:
    """Return the first script in ``SCRIPT_PATTERNS`` that occurs in a message, or 'other'."""
    matches = {
        name: F.when(body.rlike(pattern), name)
        for name, pattern in SCRIPT_PATTERNS.items()
    }
    is_ascii = F.octet_length(body) == F.length(body)
    first_match = F.when(is_ascii, matches["latin"]).otherwise(
        F.coalesce(*matches.values())
    )
    return F.coalesce(first_match, F.lit("other"))


def _message_run_to_text(run: Column) -> Column:
    # Only custom emoji have the isCustomEmoji flag, so check its presence rather than its value.
    placeholder = F.when(run["emoji"]["isCustomEmoji"].isNotNull(), EMOJI_PLACEHOLDER)
    return F.coalesce(run["text"], placeholder, run["emoji"]["emojiId"])
