"""Finding and masking credentials in texts, in SQL functions.

Each rule's pattern gives a Boolean query over trigrams. An inverted index answers the queries, and
a rule's pattern then runs only on its candidates. A rule without mandatory trigrams runs on all
texts. The index can only save work: the spans are those of running every rule on every text.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.names import as_column
from panelkit.llm import trigram_index
from panelkit.llm.expressions import (
    let,
    running_sums,
    unique_column_name,
    text_of,
    unpack_rows,
)
from panelkit.llm.trigram_queries import MATCH_ALL, derive_query
from panelkit.operators.joins import lookup_join
from panelkit.storage import materialize


class SecretRule(NamedTuple):
    """A Java pattern that never matches the empty text.

    Its leftmost matches that do not overlap are spans of ``kind``, except those whose ``group``
    has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# A private key runs to its END line, whatever escapes, quotes or headers lie between. Without one,
# it takes the headers and the base64 that follow: long runs, and short ones that end their line.
_KEY_LABEL = "[A-Z0-9 ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----"
_KEY_COMPLETE = f"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_KEY_GAP = r"""(?:[\s"'>#]|\\++[nrt])*+"""
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\++(?:/|u00[23][bBdDfF]))"
_KEY_TRUNCATED = (
    rf"(?:{_KEY_GAP}(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+)*+"
    rf"""(?:{_KEY_GAP}(?:{_BASE64}{{16,}}+|{_BASE64}++(?![^\r\n\\"'])))*+"""
)

# The published forms of some common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", f"-----BEGIN {_KEY_LABEL}(?:{_KEY_COMPLETE}|{_KEY_TRUNCATED})"
    ),
    SecretRule("github_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("google_key", r"AIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)bearer\x20+[\w.~+/=-]{20,}"),
    SecretRule("url_password", r"[a-z]{2,20}://[^\s:/@]{1,256}+:[^\s/@]{1,256}+@"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Add an array of spans: ``kind``, and ``start`` and ``end`` in code points, the end excluded.

    Spans come by start, and then in the order of the rules; those of different rules may overlap.
    ``index`` is a stored ``build_index`` of these rows. Without it, just the trigrams that the
    rules need are indexed. A null or empty text has no spans. Each row is verified on its own text,
    so null and repeated keys change nothing.
    """
    queries = {rule: derive_query(rule.pattern) for rule in rules}
    indexed = {rule: query for rule, query in queries.items() if query != MATCH_ALL}
    rows = docs.select(
        F.struct("*").alias("row"),
        trigram_index.block_id(key).alias("block"),
        trigram_index.block_bitmask(key).alias("bit"),
    )
    if indexed:
        if index is None:
            needed = set().union(*(query.trigrams() for query in indexed.values()))
            index = trigram_index.build_index(docs, needed, key, text)
        candidates = materialize(trigram_index.search(index, list(indexed.values())))
        rows = lookup_join(rows, candidates, ["block"])

    def all_spans(whole: Column) -> Column:
        found = []
        for place, rule in enumerate(rules):
            possible = whole.rlike(rule.pattern)
            if rule in indexed:
                documents = F.col("candidates")[list(indexed).index(rule)]
                candidate = (
                    F.coalesce(documents.bitwiseAND(F.col("bit")), F.lit(0)) != 0
                )
                possible = candidate & possible
            found.append(
                F.when(possible, _find_spans(whole, rule, place)).otherwise(F.array())
            )
        return F.transform(
            F.sort_array(F.concat(*found)),
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    return unpack_rows(
        rows, "row", {output: let(text_of(F.col("row")[text]), all_spans)}
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace each span of ``scan_secrets`` by ``mask``; spans that overlap or touch, by one.

    Every row stays. A text without secrets stays as it is, even if it is null.
    """
    name = unique_column_name(docs, "secrets")
    scanned = scan_secrets(docs, rules, key=key, text=text, output=name)
    masked = F.when(F.size(name) > 0, _mask_spans(text_of(text), F.col(name), mask))
    return scanned.withColumn(text, masked.otherwise(as_column(text))).drop(name)


def _find_spans(text: Column, rule: SecretRule, place: int) -> Column:
    """A match ends where the lengths of all gaps and matches up to it add up to."""
    pattern = F.lit(rule.pattern)

    def lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def locate(matches: Column) -> Column:
        gaps = F.slice(lengths(F.split(text, pattern)), 1, F.size(matches))
        ends = running_sums(F.zip_with(gaps, matches, lambda gap, match: gap + match))
        groups = lengths(F.regexp_extract_all(text, pattern, rule.group))
        return F.arrays_zip(
            ends.alias("end"), matches.alias("length"), groups.alias("group")
        )

    found = let(lengths(F.regexp_extract_all(text, pattern, 0)), locate)
    return F.transform(
        F.filter(found, lambda match: match["group"] >= rule.min_length),
        lambda match: F.struct(
            (match["end"] - match["length"]).alias("start"),
            F.lit(place).alias("place"),
            match["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """With starts and ends sorted apart, what no span covers lies from an end to the next start."""
    starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    stops = F.concat(spans["start"], F.array(F.length(text)))
    gaps = F.filter(
        F.arrays_zip(starts.alias("start"), stops.alias("stop")),
        lambda gap, i: (gap["start"] < gap["stop"]) | (i == 0) | (i == F.size(spans)),
    )

    def cut(points: Column, gap: Column) -> Column:
        # In UTF-32 a position is found at once. The byte order mark protects one in the text.
        piece = F.substring(
            points, 4 * gap["start"] + 1, 4 * (gap["stop"] - gap["start"])
        )
        return F.decode(F.concat(F.lit("\ufeff".encode("utf-32-be")), piece), "UTF-32")

    def join_gaps(points: Column) -> Column:
        return F.array_join(F.transform(gaps, lambda gap: cut(points, gap)), mask)

    return let(F.encode(text, "UTF-32"), join_gaps)
