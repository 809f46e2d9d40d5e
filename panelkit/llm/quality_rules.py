"""Quality rules as a short-circuit cascade of SQL expressions.

Evaluation stops at the first rule that rejects a document, so rule order affects the cost but never
the result. Each rule is profiled on a sample, and the rule with the most rejections per unit of
time runs first. Every measure is computed per row, and no text is shuffled.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.expressions import NOT_SPACE, SPACE, let, text_of
from panelkit.operators.columns import alias_columns


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{NOT_SPACE}+"), 0)


def _count(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


def _count_unmatched_chars(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.length(F.regexp_replace(text, pattern, ""))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def build_trigrams(words: Column) -> Column:
        start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
        return F.transform(
            start_words,
            lambda word, i: F.struct(
                F.concat_ws(" ", word, words[i + 1], words[i + 2]).alias("words"),
                i.alias("at"),
            ),
        )

    def find_duplicates(sorted_trigrams: Column) -> Column:
        return F.filter(
            sorted_trigrams,
            lambda trigram, i: (
                trigram["words"] == F.get(sorted_trigrams, i - 1)["words"]
            )
            | (trigram["words"] == F.get(sorted_trigrams, i + 1)["words"]),
        )

    starts = let(F.sort_array(let(_words(text), build_trigrams)), find_duplicates)["at"]
    covered_positions = F.flatten(
        F.transform(starts, lambda i: F.array(i, i + 1, i + 2))
    )
    return F.size(F.array_distinct(covered_positions))


# Per-document counts. Words are delimited by ASCII whitespace, and lines by line feeds.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(_words(text)),
    "word_chars": _count_unmatched_chars(f"{SPACE}+"),
    "n_symbols": _count("[#*$%&|<>]"),
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by a repeated trigram, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
    "n_lines": _count(rf"{NOT_SPACE}[^\n]*"),
    "n_letters": _count_unmatched_chars(r"[^\p{L}\p{M}]+"),
    "n_capitals": _count_unmatched_chars(r"\P{Lu}+"),
}


class Rule(NamedTuple):
    """A quality rule. ``rejects`` takes a function mapping a measure name, or "text", to a column."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


class CascadeStep(NamedTuple):
    """A rule with its cost per document and its rejection rate among documents that reach it."""

    rule: Rule
    nanoseconds: float
    rejection: float


TOO_SHORT = Rule("too_short", lambda m: m("n_words") < 50)
REPETITIVE = Rule("repetitive", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words"))
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 100 * m("n_symbols") > 30 * m("n_words")),
    Rule("duplicate_lines", lambda m: 100 * m("n_dup_lines") > 70 * m("n_lines")),
    Rule("shouting", lambda m: 100 * m("n_capitals") > 50 * m("word_chars")),
    Rule("few_letters", lambda m: 100 * m("n_letters") < 50 * m("word_chars")),
    Rule(
        "word_length",
        lambda m: ~m("word_chars").between(2 * m("n_words"), 20 * m("n_words")),
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
    text: str = "text",
) -> DataFrame:
    """Add a ``kept`` flag, true if the text passes all rules, and the measures named in ``report``.

    Other measures are computed only for documents that reach a rule which needs them. Rule order is
    determined from a sample of about ``sample_rows`` documents. All measures are 0 for null or empty
    text. A rule that evaluates to null does not reject. Rows are evaluated independently, so
    duplicates are preserved.
    """
    steps = plan_cascade(docs, rules, report, sample_rows, text)
    resolve_measure = _make_measure_resolver(
        text_of(text), {name: F.col(name) for name in report}
    )
    # OR evaluates left to right and short-circuits on the first true.
    is_rejected = reduce(
        operator.or_,
        (_is_rejected(step.rule, resolve_measure) for step in steps),
        F.lit(False),
    )
    return docs.withColumns(_build_report_columns(text_of(text), report)).withColumn(
        "kept", ~is_rejected
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
    text: str = "text",
) -> list[CascadeStep]:
    """Profile the rules on a sample and order them. Costs exclude the measures in ``report``."""
    sample_df = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    precomputed = {"text": text_of(text)} | _build_report_columns(text_of(text), report)

    def profile_rules(row: Column) -> Column:
        # Inside a lambda, array elements are evaluated in order without subexpression elimination.
        resolve_measure = _make_measure_resolver(
            row["text"], {name: row[name] for name in report}
        )
        outcomes = (_is_rejected(rule, resolve_measure).cast("long") for rule in rules)
        return F.array(
            _nano_time(),
            *(entry for outcome in outcomes for entry in (outcome, _nano_time())),
        )

    input_df = sample_df.select(F.struct(*alias_columns(precomputed)).alias("row"))
    log = F.col("log")
    rule_indices = range(len(rules))
    # One row per combination of rule outcomes, so the collect is bounded by the sample size.
    stats = (
        input_df.select(let(F.col("row"), profile_rules).alias("log"))
        .groupBy(F.array(*(log[2 * i + 1] for i in rule_indices)))
        .agg(
            F.count("*"),
            F.array(*(F.sum(log[2 * i + 2] - log[2 * i]) for i in rule_indices)),
        )
        .collect()
    )
    counts = {tuple(rejected): count for rejected, count, _ in stats}
    costs = [
        sum(timings[i] for *_, timings in stats) / max(sum(counts.values()), 1)
        for i in rule_indices
    ]
    return order_rules(rules, costs, counts)


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], counts: dict[tuple[int, ...], int]
) -> list[CascadeStep]:
    """Greedily order rules by rejection rate per unit cost, given counts per outcome combination.

    Rates are computed over the documents that pass all earlier rules, so a redundant rule runs
    last. Ties go to the cheaper rule.
    """
    steps, pending = [], list(range(len(rules)))
    while pending:
        n_docs = max(sum(counts.values()), 1)
        rejection_rates = {
            i: sum(n for rejected, n in counts.items() if rejected[i]) / n_docs
            for i in pending
        }
        best = max(
            pending, key=lambda i: (rejection_rates[i] / max(costs[i], 1), -costs[i])
        )
        steps.append(CascadeStep(rules[best], costs[best], rejection_rates[best]))
        counts = {rejected: n for rejected, n in counts.items() if not rejected[best]}
        pending.remove(best)
    return steps


def _build_report_columns(text: Column, report: Sequence[str]) -> dict[str, Column]:
    return {name: MEASURES[name](text).cast("long") for name in report}


def _make_measure_resolver(
    text: Column, precomputed: dict[str, Column]
) -> Callable[[str], Column]:
    precomputed = precomputed | {"text": text}
    return lambda name: (
        precomputed[name] if name in precomputed else MEASURES[name](text).cast("long")
    )


def _is_rejected(rule: Rule, resolve_measure: Callable[[str], Column]) -> Column:
    return F.coalesce(rule.rejects(resolve_measure), F.lit(False))


def _nano_time() -> Column:
    return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
