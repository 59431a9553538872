"""Tests that cross-parsing matches brute-force phrase counts and identifies languages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatledger.llm.language_id import (
    LanguageModel,
    SuffixAutomaton,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import collect_by_id, documents

# Synthetic test data: sample sentences labelled by language.
LABELLED_TEXTS = [
    (
        "en",
        "The children walked through the forest and watched the birds that were singing in the trees.",
    ),
    (
        "de",
        "Die Kinder gingen durch den Wald und beobachteten die Vögel, die in den Bäumen sangen.",
    ),
    ("ru", "Дети шли через лес и смотрели на птиц, которые пели на деревьях."),
    (None, "This row has no language."),
    ("xx", "12345"),
    ("yy", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(LABELLED_TEXTS * 2, "lang string, text string")
    )


@given(
    st.text("abc", min_size=1, max_size=60), st.text("abcd", min_size=1, max_size=60)
)
@settings(deadline=None)
def test_phrase_count_matches_greedy_longest_match_parsing(reference, text):
    n_phrases, phrase = 1, ""
    for char in text:
        n_phrases, phrase = (
            (n_phrases, phrase + char)
            if phrase + char in reference or not phrase
            else (n_phrases + 1, char)
        )
    padded_bytes = np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[:, None]
    assert SuffixAutomaton(reference.encode()).phrases(padded_bytes).tolist() == [
        n_phrases
    ]


def test_identifies_unseen_sentences_and_returns_und_without_letters(spark, model):
    texts = [
        "THE BIRDS WERE WATCHING",
        "Die Vögel sangen im Wald.",
        "птицы пели в лесу",
        None,
        "",
        "12 + 3 🙂",
    ]
    predictions = collect_by_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert list(model.references) == ["de", "en", "ru"]
    assert [lang for lang, _ in predictions] == ["en", "de", "ru", "und", "und", "und"]
    assert [round(score, 2) for _, score in predictions] == [1, 1, 1, 0, 0, 0]


def test_prediction_uses_full_text(spark, model):
    text = "the birds were singing " * 2000 + "die Vögel sangen im Wald " * 6000
    assert collect_by_id(
        identify_languages(documents(spark, [text]), model), "lang_pred"
    ) == ["de"]


def test_filters_out_ties_and_unwanted_languages(spark, model):
    ambiguous_model = LanguageModel({"a": b"same text", "b": b"same text"})
    assert collect_by_id(
        identify_languages(documents(spark, ["text"]), ambiguous_model),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]
    assert filter_by_language(documents(spark, ["text"]), ambiguous_model).isEmpty()
    docs_df = documents(spark, ["the birds", "die Vögel", "!!!"])
    assert collect_by_id(filter_by_language(docs_df, model), "doc_id") == [0, 1]
    assert collect_by_id(
        filter_by_language(docs_df, model, wanted=["de"]), "doc_id"
    ) == [1]
