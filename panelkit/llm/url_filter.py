"""Filter URLs using host and path rules and a blocklist of any size.

The blocklist is summarized in a blocked Bloom filter; see Putze, Sanders and Singler, "Cache-, hash-
and space-efficient Bloom filters" (2007). URLs that the filter rules out are never shuffled. The
rest are checked against the blocklist with an exact hash join, which removes false positives.
"""

import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import ColumnOrName
from panelkit.llm.expressions import text_of, unpack_rows
from panelkit.storage import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(?i:utm_[a-z]+|fbclid|gclid|ref)(=|\z)|\A\z"


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 12,
    max_filter_bytes: int = 64 * 2**20,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, a ``listed`` flag and the ``verdict`` to each page.

    Both DataFrames must have the ``url`` column. The longest matching rule takes precedence, with
    ties going to the longer host. If no rule matches, a URL is blocked when its canonical form (see
    ``canonicalize_url``) is on the blocklist. A blocklist too large for ``max_filter_bytes`` only
    increases the number of URLs that reach the join.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed and is allowed.
    Each input row is returned exactly once, even if its URL is duplicated in either DataFrame.
    """
    entries_df = (
        blocklist.select(canonicalize_url(url).alias("canonical")).dropna().distinct()
    )
    entries_df = materialize(entries_df.withColumn("listed", F.lit(True)))
    bloom_filter = BlockedBloomFilter(
        entries_df, "canonical", bits_per_url, max_filter_bytes
    )

    df = pages.select(
        F.struct("*").alias("row"), canonicalize_url(url).alias("canonical")
    )
    is_candidate = F.col("canonical").isNotNull() & bloom_filter.might_contain(
        "canonical"
    )
    # Adaptive query execution splits the skewed partitions caused by heavily duplicated URLs.
    joined_df = df.filter(is_candidate).join(
        entries_df.hint("shuffle_hash"), "canonical", "left"
    )
    df = joined_df.unionByName(df.filter(~is_candidate), allowMissingColumns=True)

    raw_url = F.col("row")[url]
    df = df.withColumns({"host": extract_host(raw_url), "path": extract_path(raw_url)})
    df = df.withColumn("rule", _find_matching_rule(rules, F.col("host"), F.col("path")))
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "listed": F.col("listed").isNotNull(),
        "verdict": F.coalesce(
            "rule.verdict", F.when(F.col("listed"), BLOCK), F.lit(ALLOW)
        ),
    }
    return unpack_rows(df, "row", new_columns)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the host after the first ``://``, up to ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    host = F.regexp_extract(text_of(url), _URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(text_of(url), _URL_PARTS_PATTERN, 2)


def canonicalize_url(url: ColumnOrName) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(?s:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = F.rtrim(extract_path(url), F.lit("/"))
    parameters = F.split(F.regexp_extract(text_of(url), _URL_PARTS_PATTERN, 3), "&")
    query = F.array_join(
        F.sort_array(F.filter(parameters, lambda p: ~p.rlike(_TRACKING_PARAM_PATTERN))),
        "&",
    )
    return F.when(
        host != "", F.concat(host, path, F.regexp_replace(query, r"\A(?=(?s:.))", "?"))
    )


class BlockedBloomFilter:
    """A Bloom filter in which a value sets one bit in each of the eight words of one cache line.

    The filter is built with a distributed aggregation and then broadcast. Its size is capped at
    ``max_bytes``.
    """

    WORDS = 8

    def __init__(
        self, rows: DataFrame, column: str, bits_per_value: int, max_bytes: int
    ):
        target_blocks = math.ceil(rows.count() * bits_per_value / (64 * self.WORDS))
        self.blocks = max(min(target_blocks, max_bytes // (8 * self.WORDS)), 1)
        block_id, bit_hash = self._hashes(column)
        bit_positions = (
            F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(self.WORDS)
        )
        words = (
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), pos))
            for pos in bit_positions
        )
        populated_blocks = rows.groupBy(block_id).agg(*words).toArrow()
        table = np.zeros((self.blocks, self.WORDS), np.int64)
        table[populated_blocks.column(0).to_numpy()] = np.column_stack(
            populated_blocks.columns[1:]
        )
        self._table = rows.sparkSession.sparkContext.broadcast(table)

    def might_contain(self, column: str) -> Column:
        """Test each value for membership, with possible false positives but no false negatives."""
        table = self._table
        shifts = 6 * np.arange(self.WORDS)

        def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for block_ids, bit_hashes in batches:
                bit_positions = bit_hashes.to_numpy()[:, None] >> shifts & 63
                yield pa.array(
                    (table.value[block_ids.to_numpy()] >> bit_positions & 1).all(axis=1)
                )

        return F.arrow_udf(probe, "boolean")(*self._hashes(column))

    def _hashes(self, column: str) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64(column), F.lit(self.blocks)), F.xxhash64(
            F.lit(1), column
        )


def _find_matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host))):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"The verdict of {rule.name} must be {ALLOW} or {BLOCK}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_fields = F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias(
            "verdict"
        )
        matched_rule = matched_rule.when(is_match, F.struct(*rule_fields))
    return matched_rule
