"""Tests that decontamination flags verbatim and re-parameterised benchmark items and keeps clean documents."""

from random import Random

from chatledger.llm.decontamination import decontaminate, flag_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

# Synthetic test data: benchmark questions.
BENCHMARK_ITEMS = [
    (1, "today Anna gives Boris 3 kg of plums and then Anna sells the rest"),
    (
        2,
        "If a train covers 120 miles in two hours, what distance does the same train cover in 5 hours?",
    ),
    (3, "Which river runs through the old capital of the north?"),
    (4, "Too short to tell"),
    (5, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (None, "this item has no id but is long enough to count"),
    (6, None),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_counts_verbatim_reparameterised_and_inconsistent_matches(spark):
    cases = {
        "today: ANNA GIVES BORIS 3 KG OF PLUMS,\nAND THEN ANNA SELLS THE REST!": (
            True,
            [1],
            2,
            0,
            0,
        ),
        "today Émile gives Chen 4.5 pounds of plums and then Émile sells the rest": (
            True,
            [1],
            0,
            2,
            0,
        ),
        "today Émile gives Chen 4.5 pounds of plums and then Dora sells the rest": (
            False,
            [],
            0,
            0,
            2,
        ),
        "If a train covers 1,500 km in 1 day, what distance does the same train cover in six h?": (
            True,
            [2],
            0,
            6,
            1,
        ),
        "If a train covers 15 km in 1 hour, what distance does the same train cover in six h?": (
            True,
            [2],
            0,
            7,
            0,
        ),
        "quiz - which river runs through the old capital of the north - answer below": (
            True,
            [3],
            1,
            0,
            0,
        ),
        "which river runs through the old capital of the south": (False, [], 0, 0, 0),
        "Too short to tell": (False, [], 0, 0, 0),
        "9 8 7 6 5 4 3 2 1 0 1 2 3 4 5": (False, [], 0, 0, 0),
        "1 2 3 4 5 6 7 8 9 10 11 12 13": (True, [5], 1, 0, 0),
        "this item has no id but is long enough to count": (True, [], 1, 0, 0),
    }
    flagged_df = flag_contamination(
        documents(spark, list(cases)), benchmark(spark, BENCHMARK_ITEMS * 2)
    )
    columns = [
        "contaminated",
        "item_ids",
        "n_verbatim",
        "n_reparameterised",
        "n_inconsistent",
    ]
    assert collect_by_id(flagged_df, *columns) == list(cases.values())


def test_slots_match_multiword_values(spark):
    cases = {
        "today Mary Ann gives Jean-Luc twenty-five kg of plums and then Mary Ann sells the rest": [
            1
        ],
        "today Mary Ann gives Jean-Luc 2 million kg of plums and then Jean-Luc sells the rest": [],
        "today Mary. Ann gives Chen 3 kg of plums and then Ann sells the others": [],
        "how many plums does Omar keep after he sells 9 of them": [7],
    }
    items = [
        *BENCHMARK_ITEMS,
        (
            7,
            "how many plums does Lady Jane Grey keep after she sells three hundred of them",
        ),
    ]
    flagged_df = flag_contamination(
        documents(spark, list(cases)), benchmark(spark, items)
    )
    assert collect_by_id(flagged_df, "item_ids") == list(cases.values())


def test_detects_reparameterised_items_that_are_mostly_slots(spark):
    def format_range(start: int, count: int) -> str:
        return ", ".join(map(str, range(start, start + count)))

    # Synthetic test data: questions that consist mostly of names, numbers and units.
    items = [
        (1, "Tom drives 60 miles in 2 hours. How far does he drive in 5 hours?"),
        (2, f"put {format_range(100, 20)} in order"),
        (3, f"Ann has {format_range(200, 300)}; Ann wins"),
    ]
    cases = {
        "Sam drives 90 km in 3 hours. How far does he drive in 7 hours?": [1],
        "Tom drives 90 miles in 2 hours. How far does he drive in 5 hours?": [1],
        f"now put {format_range(1000, 20)} in order please": [2],
        f"now put {format_range(1000, 20)} in boxes": [],
        f"so Eve has {format_range(1000, 300)}; Eve wins again": [3],
        f"so Eve has {format_range(1000, 300)}; Joe wins again": [],
        format_range(1000, 400): [],
    }
    flagged_df = flag_contamination(
        documents(spark, list(cases)), benchmark(spark, items)
    )
    assert collect_by_id(flagged_df, "contaminated", "item_ids") == [
        (bool(ids), ids) for ids in cases.values()
    ]


def test_detects_items_in_unspaced_scripts_and_logs_ignored_count(spark, caplog):
    # Synthetic test data: questions in Chinese, Japanese and Thai.
    items = [
        (7, "一列火车两小时行驶了120公里，它五小时能行驶多少公里？"),
        (8, "日本でいちばん長い川の名前は何ですか？"),
        (9, "แม่น้ำสายใดยาวที่สุดในประเทศไทย"),
        (10, "你好吗？"),
    ]
    cases = {
        "请问一列火车两小时行驶了120公里, 它五小时能行驶多少公里呢": [7],
        "一列火车两小时行驶了90公里，它五小时": [7],
        "では日本でいちばん長い川の名前は何ですかと聞いた": [8],
        "ถามว่าแม่น้ำสายใดยาวที่สุดในประเทศไทยครับ": [9],
        "日本でいちばん高い山の名前は何ですか？": [],
        "你好吗？": [],
    }
    flagged_df = flag_contamination(
        documents(spark, list(cases)), benchmark(spark, BENCHMARK_ITEMS + items)
    )
    assert collect_by_id(flagged_df, "item_ids") == list(cases.values())
    assert "Ignored 3 benchmark items of fewer than 8 terms." in caplog.messages


def test_drops_documents_when_overlap_reaches_window_length(spark):
    rng = Random(3)
    items = [generate_text(rng, 40) for _ in range(50)]
    lengths = [rng.randrange(25) for _ in range(200)]
    texts = [
        " ".join(
            [generate_text(rng, 80), *rng.choice(items).split()[5 : 5 + length], "end"]
        )
        for length in lengths
    ]
    clean_df = decontaminate(
        documents(spark, texts), benchmark(spark, list(enumerate(items)))
    )
    assert collect_by_id(clean_df, "doc_id") == [
        doc_id for doc_id, length in enumerate(lengths) if length < 13
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        collect_by_id(
            decontaminate(documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])),
            "text",
        )
        == EDGE_CASE_TEXTS
    )
