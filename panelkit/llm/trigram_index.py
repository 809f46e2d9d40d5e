"""An inverted index from trigrams to documents, in SQL functions.

A posting list is cut into blocks of 64 consecutive keys, each held as one 64-bit map. So the list
of a trigram that is in every document is spread like any other, and a Boolean query is bitwise
arithmetic within each block.
"""

import re
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.llm.expressions import text_of
from panelkit.llm.trigram_queries import Query


def build_index(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Postings of the lower-cased texts: ``trigram``, ``block`` and the block's ``documents``.

    By default all trigrams are indexed, which suits an index that is stored for later rules.
    Rows with equal keys share a bit, as do null and 0; that can only add candidates.
    """
    wanted = "(?s:...)" if trigrams is None else _build_trie_pattern(sorted(trigrams))
    found = F.regexp_extract_all(F.lower(text_of(text)), F.lit(f"(?=({wanted}))"), 1)
    return (
        docs.select(
            F.explode(F.array_distinct(found)).alias("trigram"),
            block_id(key).alias("block"),
            block_bitmask(key).alias("bit"),
        )
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("documents"))
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Each ``block`` with a candidate, and its ``candidates``: one bit map per query."""
    needed = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = (
        index.filter(F.col("trigram").isin(needed))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "documents"))).alias(
                "postings"
            )
        )
    )
    found = postings.select(
        "block", F.array(*map(_evaluate_query, queries)).alias("candidates")
    )
    return found.filter(F.exists("candidates", lambda documents: documents != 0))


def block_id(key: str) -> Column:
    """The block of the index that an integer key lies in."""
    return F.shiftright(_key_as_long(key), 6)


def block_bitmask(key: str) -> Column:
    """A key's bit in the maps of its block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(_key_as_long(key), 64).cast("int")
    )


def _key_as_long(key: str) -> Column:
    return F.coalesce(as_column(key).cast("long"), F.lit(0))


def _evaluate_query(query: Query | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
    combine = "bitwiseAND" if query.needs_all else "bitwiseOR"
    parts = map(_evaluate_query, sorted(query.parts, key=str))
    return reduce(lambda left, right: getattr(left, combine)(right), parts)


def _build_trie_pattern(strings: list[str]) -> str:
    """A pattern for sorted strings of one length, nested so that it tries each character once."""
    if not strings[0]:
        return ""
    branches = (
        re.escape(first) + _build_trie_pattern([string[1:] for string in rest])
        for first, rest in groupby(strings, lambda string: string[0])
    )
    return f"(?:{'|'.join(branches)})"
