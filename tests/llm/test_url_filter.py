import re

from pyspark.sql import functions as F

from panelkit.llm import jobs
from panelkit.llm.tables import load
from panelkit.llm.url_filter import BlockedBloomFilter, canonicalize_url, filter_urls
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal, get_physical_plan, settings


def make_urls(spark, values):
    return spark.createDataFrame([(value,) for value in values], "url string")


def make_sequential_urls(spark, start, stop):
    return spark.range(start, stop).selectExpr("concat('https://example.org/', id) url")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/es/" + "x" * 200_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("file:///en/", "", "/en/", None, "allow"),
        (
            "http://EXAMPLE.com/en/a?b#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        ("a\n://É.net/fr/\n://b", "É.net", "/fr/\n://b", "net/fr/", "block"),
        (f"http://net{long_path}", "net", long_path, "net/es/", "block"),
        ("http://example.com/listed", "example.com", "/listed", "com/", "allow"),
        *[("http://example.org/listed/#top", "example.org", "/listed/", None, "block")]
        * 2,
    ]
    blocklist = [None, "", "no scheme", "https://example.com/listed"]
    blocklist += ["ftp://Example.org/listed"] * 2
    pages = with_clashing_columns(make_urls(spark, [case[0] for case in cases]))
    result = filter_urls(pages, make_urls(spark, blocklist), jobs.URL_RULES)
    assert_rows_equal(result.select("url", "host", "path", "rule", "verdict"), cases)
    assert result.select("row", "`a.b`").distinct().collect() == [("row", "a.b")]


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://user@WWW.Example.org.:443/A/?b=2&utm_source=x&a=1&#top": "example.org/A?a=1&b=2",
        "http://example.org/A?ref=x": "example.org/A",
        "http://example.org:8080/?reference=1": "example.org:8080?reference=1",
        "http://example.org": "example.org",
        "example.org": None,
    }
    assert (
        dict(
            make_urls(spark, expected).select("url", canonicalize_url("url")).collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(
        make_sequential_urls(spark, 0, 20_000), "url", 12, max_bytes=2**20
    )
    assert (
        make_sequential_urls(spark, 0, 20_000)
        .filter(bloom.might_contain("url"))
        .count()
        == 20_000
    )
    assert (
        0
        < make_sequential_urls(spark, 20_000, 40_000)
        .filter(bloom.might_contain("url"))
        .count()
        < 200
    )


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pages = make_sequential_urls(spark, 0, 3000)
        blocklist = make_sequential_urls(spark, 2000, 5000)
        result = filter_urls(pages, blocklist, max_filter_bytes=64)
        blocked = result.filter(F.col("verdict") == "block")
        assert_rows_equal(
            blocked.select("url"), make_sequential_urls(spark, 2000, 3000)
        )
        assert result.count() == 3000 and "ShuffledHashJoin" in get_physical_plan(
            result
        )


def test_handles_empty_blocklist_and_empty_input(spark):
    urls = make_sequential_urls(spark, 0, 3)
    empty_df = make_urls(spark, [])
    assert [row.verdict for row in filter_urls(urls, empty_df).collect()] == [
        "allow"
    ] * 3
    assert filter_urls(empty_df, urls).collect() == []


def test_job_matches_reference_implementation(spark, data_dir):
    pages = load(spark, data_dir, "pages").collect()
    blocklist = {
        page.url for page in pages if re.search(jobs.INSULT_PATTERN, page.html)
    }
    expected = []
    for page in pages:
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page.url).groups()
        host = host.encode().lower().decode()
        verdicts = {}
        for verdict, rule_host, rule_path in jobs.URL_RULES:
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path):
                verdicts[rule_host + rule_path] = verdict
        rule = max(verdicts, key=len, default=None)
        verdict = verdicts.get(rule, "block" if page.url in blocklist else "allow")
        expected.append(
            (page.page_id, host, path, rule, verdict, page.url in blocklist)
        )
    assert_rows_equal(jobs.url_verdicts(spark, data_dir), expected)
    assert any(row[3:] == (None, "block", True) for row in expected)
