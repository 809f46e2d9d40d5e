"""Small test corpora and reference implementations for the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  Two\r\n\r\nlines,   OF  text.  ",
    "no\u00a0break\u2003em\x1cfile\x85next",
    "Ünï cöde İstanbul ΟΔΟΣ straße e\u0301 \u0301x 漢字かな 😀𐍈\ufeff\x00",
    "it's <s> </s> <unk> <0x41> \u2581x <|endoftext|> <|ENDOFTEXT|> a=\u0338b",
)

# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = (
    "id row node block bit lot range amount slots fields host rule Score a.b".split()
)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words, nearly all of them distinct."""
    rng = random.Random(seed)
    word_letters = (
        rng.choices("etaoinshrdlu", k=rng.randint(3, 8)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_letters))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def smallest_reachable(num_nodes: int, edges: Iterable[Sequence[int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return [find(node) for node in range(num_nodes)]


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
