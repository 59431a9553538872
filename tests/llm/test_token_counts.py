"""Tests that chunked token counts match the counts from encoding each full text."""

from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chatledger.llm.queries import get_vocabulary_path
from chatledger.llm.token_counts import ChunkEncoder, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents

# Synthetic test data: fragments that tokenise differently when split by a chunk boundary.
FRAGMENTS = ["it's", "'ll", "''", " ", "   ", "\n\n", "<|endoftext|>"]
FRAGMENTS += ["é", "ᄀ", "ᅡ", "İ", "123", "語", "🙂", "?!", "word"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_tokenizer_regardless_of_chunk_boundaries(spark, name):
    rng = Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(20, 500))) for _ in range(60)
    ]
    # These texts have no stable token boundary within the chunk overlap, so they require a wider overlap.
    texts += [
        "ab" * 900,
        "start " + "q" * 400 + " and then some more words" * 40,
        "x" + " " * 700 + "y",
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0]]
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    counts_df = count_tokens(
        documents(spark, texts), get_vocabulary_path(name), chunk_chars=101, overlap=70
    )
    assert collect_by_id(counts_df, "n_tokens") == [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize(
    "name, separable", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_is_enabled_only_when_counts_are_unaffected(name, separable):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    fragments = FRAGMENTS * 20 + [
        chr(code_point) for code_point in (*range(0x400), *range(0x2000, 0x2030))
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(2000)]
    encoder = ChunkEncoder(tokenizer.to_str())
    assert bool(encoder.word_counts) == separable
    for batch in (texts[:1500], texts[500:], [""]):
        assert encoder.count(pa.array(batch)).to_pylist() == [
            len(tokenizer.encode(text)) for text in batch
        ]


def test_finds_stable_boundaries_in_prose_but_not_within_long_word():
    encoder = ChunkEncoder(
        Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json")).to_str()
    )

    def find_common_boundaries(text: str) -> set[int]:
        left, right = (
            encoder.tokenizer.encode(chunk) for chunk in (text[:200], text[103:])
        )
        return (
            encoder.boundaries(left, 103, 200).keys()
            & encoder.boundaries(right, 0, 97).keys()
        )

    assert find_common_boundaries("many short words " * 20)
    assert not find_common_boundaries("a " + "z" * 300)


def test_rejects_overlap_larger_than_chunk_size(spark):
    with pytest.raises(ValueError):
        count_tokens(
            documents(spark, []),
            get_vocabulary_path("word_bpe_49k.json"),
            chunk_chars=10,
            overlap=11,
        )
