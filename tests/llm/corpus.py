"""Small synthetic corpora and shared test helpers."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Synthetic test data: texts that tend to break tokenisers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 !!! ???",
    "a\x00b \x85 c d e　f",
    "ẹ́ İstanbul ẞ ΣΊΣΥΦΟΣ ǅ",
    "日本語のテキスト、そして絵文字🙂🙂 𝔘𝔫𝔦",
    "  two  spaces   and\ttabs\n\n\nlines  ",
    "<|endoftext|> it's <s> <0x41> </s><unk>",
    "w" * 300,
]
# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "digest",
    "node",
    "given0",
    "_keyHash",
    "owner",
    "spans",
    "count",
    "a.b",
    "odd `name`",
]


def generate_text(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of `n_words` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a DataFrame of documents, with sequential ids from 0 by default."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names require quoting or may collide with the operators' internal columns."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_id(df: DataFrame, *columns: str, id: str = "doc_id") -> list:
    """Collect values sorted by id (nulls last), as scalars for one column or tuples for several."""
    rows = sorted(
        df.select(id, *columns).collect(),
        key=lambda row: (row[0] is None, row[0], str(row)),
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]


def compute_degrees_and_components(
    adjacency: list[list[bool]],
) -> list[tuple[int, int]]:
    """Return each node's degree and the smallest node index in its connected component.

    The adjacency matrix must be symmetric and have no self-loops.
    """
    component_ids = {}
    for root in range(len(adjacency)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += [
                    neighbour
                    for neighbour, has_edge in enumerate(adjacency[node])
                    if has_edge
                ]
    return [(sum(row), component_ids[node]) for node, row in enumerate(adjacency)]
