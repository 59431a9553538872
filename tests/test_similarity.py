"""Tests for near-duplicate search against brute-force pairwise comparison."""

import random
import string

import pytest

from chatledger.operators.similarity import find_near_duplicates
from chatledger.queries.content import missed_spam_variants
from chatledger.queries.moderation import FLAG_DELETED_CHATS_SQL
from tests.builders import create_df, collect_sorted_tuples
from tests.comparison import run_sql_to_pandas
from tests.traffic import generate_random_texts, measure_shuffle_bytes

TEXT_SCHEMA = "text string, target boolean"


def assert_precision_and_recall(matches: list[tuple], texts: dict[str, bool]) -> None:
    shingles = {text: {text[i : i + 5] for i in range(len(text) - 4)} for text in texts}

    def jaccard(a: str, b: str) -> float:
        return len(shingles[a] & shingles[b]) / max(len(shingles[a] | shingles[b]), 1)

    for text, match, similarity in matches:
        assert texts[match] and not texts[text]
        assert similarity == pytest.approx(jaccard(text, match)) and similarity >= 0.7
    targets = [text for text in texts if texts[text]]
    expected_texts = {
        a for a in texts if not texts[a] and any(jaccard(a, b) >= 0.8 for b in targets)
    }
    matched_texts = {text for text, _, _ in matches}
    assert len(matched_texts) == len(matches)
    assert expected_texts and len(expected_texts & matched_texts) >= 0.95 * len(
        expected_texts
    )


def test_missed_spam_variants(spark, export_dir):
    texts = run_sql_to_pandas(
        f"""SELECT lower(body) AS text, bool_or(deleted_by_mod) FROM ({FLAG_DELETED_CHATS_SQL})
            WHERE length(text) >= 30 GROUP BY ALL""",
        export_dir,
    )
    assert_precision_and_recall(
        collect_sorted_tuples(missed_spam_variants(spark, export_dir)),
        dict(texts.to_numpy()),
    )


def test_finds_true_match_among_many_below_threshold_candidates(spark):
    # Synthetic spam: one template with random suffixes, giving a pairwise Jaccard similarity of about 0.65.
    rng = random.Random(1)

    def generate_text(length: int) -> str:
        return "".join(rng.choices(string.ascii_lowercase + "😀あ\n ", k=length))

    template = generate_text(120)
    variants = [template + generate_text(30) for _ in range(600)]
    texts = {text: i < 400 for i, text in enumerate(variants)}
    texts |= {text[:-12] + generate_text(12): False for text in variants[:100]}

    assert_precision_and_recall(
        collect_sorted_tuples(
            find_near_duplicates(create_df(spark, TEXT_SCHEMA, list(texts.items())))
        ),
        texts,
    )


def test_finds_base_template_among_thousands_of_variants(spark):
    # Synthetic spam: each variant has similarity just over 0.8 to the template and about 0.67 to other variants.
    rng = random.Random(3)

    def generate_text(length: int) -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=length))

    template = generate_text(120)
    undeleted = {template + generate_text(28) for _ in range(300)}
    deleted = {template, *(template + generate_text(28) for _ in range(4000))}
    texts = [(text, text in deleted) for text in sorted(undeleted | deleted)]

    matches = collect_sorted_tuples(
        find_near_duplicates(create_df(spark, TEXT_SCHEMA, texts))
    )
    assert len(matches) == len(undeleted)
    assert {
        text
        for text, match, similarity in matches
        if match in deleted and similarity >= 0.7
    } == undeleted


def test_exact_search_threshold_is_inclusive(spark):
    # 44 distinct characters yield 40 shingles; the first 36 characters yield 32 and the first 35 yield 31.
    first, second = (
        "".join(map(chr, range(start, start + 44))) for start in (0x4E00, 0x5E00)
    )
    texts = {
        first: True,
        first[:36]: False,
        first[:35]: False,
        second[:36]: True,
        second: False,
    }
    matches = collect_sorted_tuples(
        find_near_duplicates(
            create_df(spark, TEXT_SCHEMA, list(texts.items())), accept=0.8, tries=0
        )
    )
    assert sorted(matches) == [(first[:36], first, 0.8), (second, second[:36], 0.8)]


def test_comparison_count_scales_near_linearly_on_template_spam(spark, caplog):
    # Synthetic spam: ten slots, each filled with one of four phrases.
    rng = random.Random(2)
    slots = [
        ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(4)]
        for _ in range(10)
    ]
    caplog.set_level("DEBUG", "chatledger.operators.similarity")
    comparisons_per_text = []
    for size in (4000, 1000):
        texts = {
            " and also ".join(map(rng.choice, slots)): i % 2 == 0 for i in range(size)
        }
        caplog.clear()
        matches = collect_sorted_tuples(
            find_near_duplicates(create_df(spark, TEXT_SCHEMA, list(texts.items())))
        )
        comparisons_per_text.append(
            sum(record.args[0] for record in caplog.records if "Compared" in record.msg)
            / size
        )
    assert_precision_and_recall(matches, texts)
    assert comparisons_per_text[0] < 2 * comparisons_per_text[1]


def test_compares_full_texts_and_ignores_texts_shorter_than_shingle_size(spark):
    words = [str(number) for number in range(6000)]
    texts = {
        " ".join(words[:3000]): True,
        " ".join(words[100:3100]): False,
        " ".join(words[:1500] + words[4000:]): False,
        "": False,
        "abc": True,
        "abcd": False,
    }
    matches = collect_sorted_tuples(
        find_near_duplicates(create_df(spark, TEXT_SCHEMA, list(texts.items())))
    )
    assert len(matches) == 1
    assert_precision_and_recall(matches, texts)


def test_tokens_of_unmatched_texts_are_not_shuffled(spark):
    random_texts = generate_random_texts(600, 400)
    texts = {text: i < 20 for i, text in enumerate(random_texts)} | {
        random_texts[0][:-9]: False
    }
    df = create_df(spark, TEXT_SCHEMA, list(texts.items()))

    matches, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_sorted_tuples(find_near_duplicates(df))
    )

    assert_precision_and_recall(matches, texts)
    assert shuffle_bytes < 20 * sum(map(len, texts))


def test_exact_search_finds_all_matches_when_few_tokens_are_ranked(spark, monkeypatch):
    monkeypatch.setattr("chatledger.operators.similarity._RANKED_TOKENS", 100)
    monkeypatch.setattr("chatledger.operators.similarity._BUNDLE", 16)
    template, *suffixes = generate_random_texts(101, 60)
    expected = {template + suffix[:-20]: template + suffix for suffix in suffixes}
    texts = [(text, False) for text in expected] + [
        (text, True) for text in expected.values()
    ]

    assert (
        dict(
            collect_sorted_tuples(
                find_near_duplicates(create_df(spark, TEXT_SCHEMA, texts), tries=0),
                "text",
                "match",
            )
        )
        == expected
    )
