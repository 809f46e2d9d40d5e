import random
import re
from collections import Counter

from pyspark.sql import functions as F

from panelkit.llm import jobs, sql
from panelkit.llm.quality_rules import (
    REPETITIVE,
    RULES,
    TOO_SHORT,
    Rule,
    apply_rules,
    order_rules,
    plan_cascade,
)
from panelkit.llm.tables import load
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents,
    random_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_matches_sql


def plain_measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "x\nx\r\nx\n \n \n"]
    texts += ["spam " * 100_000, random_text(1, 100_000)]
    texts += [
        "".join(rng.choices("ab#😀  \n", k=rng.randrange(200))) for _ in range(100)
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts * 2])
    )
    result = apply_rules(docs, report=jobs.REPORTED_MEASURES, sample_rows=20)
    assert result.columns == [*docs.columns, *jobs.REPORTED_MEASURES, "kept"]
    assert result.select(*jobs.REPORTED_MEASURES).collect() == list(
        map(plain_measures, texts * 2)
    )
    assert_native_plan(result)


def test_rejects_low_quality_texts_regardless_of_rule_order(spark):
    clean = random_text(1, 50)
    low_quality = [
        None,
        random_text(1, 49),
        f"{clean} {clean}",
        clean.replace(" ", "# "),
        clean + "\nmenu" * 12,
        clean.upper(),
        " ".join(map(str, range(1000, 1100))),
        " ".join(word * 8 for word in clean.split()),
    ]
    docs = make_documents(spark, enumerate([clean, *low_quality]))
    for rules in (RULES, RULES[::-1]):
        filtered = apply_rules(docs, rules, sample_rows=0).filter("kept")
        assert filtered.select("text").collect() == [(clean,)]


def test_orders_rules_by_conditional_rejection_rate_per_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "twin", "rare")]
    counts = {(1, 1, 1, 0): 30, (1, 0, 0, 0): 20, (0, 0, 0, 1): 1, (0, 0, 0, 0): 49}
    steps = order_rules(rules, [100, 10, 11, 10], counts)
    assert [step.rule.name for step in steps] == ["cheap", "dear", "rare", "twin"]
    assert [step.rejection for step in steps] == [0.3, 20 / 70, 1 / 50, 0]


def test_plan_cascade_measures_costs_and_rejection_rates(spark):
    texts = [
        random_text(key, 2000) + " " + random_text(key, 2000 * (key % 2))
        for key in range(60)
    ]
    cheap_rule = Rule("long", lambda m: F.octet_length(m("text")) > 20_000)
    steps = plan_cascade(
        make_documents(spark, enumerate(texts)), [TOO_SHORT, REPETITIVE, cheap_rule]
    )
    costs = {step.rule: step.nanoseconds for step in steps}
    assert (steps[0].rule, steps[0].rejection) == (cheap_rule, 0.5)
    assert costs[REPETITIVE] > costs[cheap_rule]


def test_rules_short_circuit_after_rejection(spark):
    def raise_on_rare_text(m):
        return F.when(m("text") == "rare", F.raise_error("evaluated")).otherwise(
            F.lit(None)
        )

    docs = make_documents(spark, enumerate(["short"] * 3000 + ["rare"]))
    rules = [Rule("fussy", lambda m: raise_on_rare_text(m).cast("boolean")), TOO_SHORT]
    assert not any(
        row.kept for row in apply_rules(docs, rules, sample_rows=20).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql_and_labels(spark, data_dir):
    verdicts = jobs.rule_verdicts(spark, data_dir)
    assert_matches_sql(verdicts, sql.RULE_VERDICTS, data_dir)
    labelled = verdicts.join(load(spark, data_dir, "labels"), "doc_id").filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
