"""Helpers for small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallylake.sources.tables import literal_table
from tests.support import get_executed_plan

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "\n\n",
    "x",
    "12 345 !?",
    "nul \x00 inside\r\nnext line",
    "Ünïcödé ΑΒΓ 漢字 😀 é   ",
)

# Names that collide with the operators' internal columns or require quoting.
_CONFLICTING_COLUMNS = """
    key _key copy decided result row node cluster checksum size offset block position part place
    score ids tree bands digest kept start count a.b Tokens
""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return literal_table(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("own") for name in _CONFLICTING_COLUMNS})


def preserves_conflicting_columns(result: DataFrame, *replaced_columns: str) -> bool:
    preserved_columns = [
        name for name in _CONFLICTING_COLUMNS if name not in replaced_columns
    ]
    return all(
        row[name] == "own" for row in result.collect() for name in preserved_columns
    )


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghiß", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def replace_random_words(words: Sequence[str], num_edits: int, seed: int) -> list[str]:
    edit_indices = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}x{i}" if i in edit_indices else word for i, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").lower())


def count_shingles(text: str | None, weighted: bool) -> Counter:
    words = split_words(text)
    shingles = [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
    return Counter(shingles if weighted else set(shingles))


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def find_connected_components[T](
    items: Sequence[T], are_linked: Callable[[T, T], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component, by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and are_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def uses_python_udf(result: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(result)))
