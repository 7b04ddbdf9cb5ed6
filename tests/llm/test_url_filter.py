import re

import pyarrow.parquet as pq
import pytest

from panelspark.llm import jobs
from panelspark.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    Rule,
    filter_urls,
    build_term_weights,
)
from tests.llm.support import (
    documents,
    collect_dicts,
    collect_tuples,
    with_clashing_columns,
)
from tests.support.frames import physical_plan


def judged(spark, urls, *args) -> list[dict]:
    """Run ``filter_urls`` on the given URLs and collect the verdict rows. All test URLs are synthetic."""
    return collect_dicts(
        filter_urls(documents(spark, enumerate(urls)).toDF("page_id", "url"), *args)
    )


def reference_verdict(url: str) -> tuple:
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url))
        else ("", "")
    )
    matching_rules = [
        r
        for r in jobs.SITE_RULES
        if f".{host.lower()}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    if rule := max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    ):
        return host.lower(), path, rule.host + rule.path, rule.verdict
    words = set(re.findall("[a-z]+", url.lower()))
    return (
        host.lower(),
        path,
        None,
        (
            "block"
            if words & {*STRICT_TERMS} or len(words & {*SOFT_TERMS}) > 1
            else "allow"
        ),
    )


def test_job_matches_reference_without_shuffle(spark, corpus_dir):
    urls = (
        pq.read_table(f"{corpus_dir}/pages.parquet")
        .sort_by("page_id")["url"]
        .to_pylist()
    )
    result = jobs.url_verdicts(spark, corpus_dir)
    actual = [
        row[1:]
        for row in collect_tuples(result, "page_id", "host", "path", "rule", "verdict")
    ]
    assert actual == [reference_verdict(url or "") for url in urls]
    assert "Exchange" not in physical_plan(result) and "html" not in physical_plan(
        result
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/en/12?q=/es/": ("example.org/en/1", "block"),
        "https://example.org/en/2/xxx": ("org/", "allow"),
        "https://notexample.org/es/": ("org/", "allow"),
        "https://example.org?x=/es/": (None, "allow"),
        "https://example.org:80/es/": (None, "allow"),
        "https://example.com/DE/": (None, "allow"),
        "x://com/de/#y://example.org/": ("com/de/", "block"),
    }
    assert [
        (row["rule"], row["verdict"]) for row in judged(spark, cases, jobs.SITE_RULES)
    ] == list(cases.values())
    [tied_row] = judged(
        spark,
        ["http://a.test/ab"],
        [Rule("allow", "a.test"), Rule("block", "test", "/ab")],
    )
    assert (tied_row["rule"], tied_row["verdict"]) == ("test/ab", "block")


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.test/XXX2": ("block", 1, 0),
        "http://a.test/%78xｘ": ("block", 1, 0),
        "http://essex.test/xxxl/alphabet/winé": ("allow", 0, 0),
        "http://casino.test/casino?casino": ("allow", 0, 1),
        "http://casino.test/?big_bonus": ("block", 0, 2),
    }
    assert [
        (r["verdict"], r["strict_hits"], r["soft_hits"]) for r in judged(spark, cases)
    ] == list(cases.values())
    overlapping_terms = build_term_weights([], ["a-b", "b-c", "c"], soft_hits=3)
    assert [
        row["verdict"] for row in judged(spark, ["a-b-c", "b-c"], [], overlapping_terms)
    ] == ["block", "allow"]


def test_matches_concatenated_terms_and_downweights_common_terms_outside_host(spark):
    cases = {
        "http://freeporn.test/": ("block", ["free", "porn"]),
        "http://a.test/casinobonusbets": ("block", ["bets", "bonus", "casino"]),
        "http://freeport.test/unisexbets/xxxxxx": ("allow", []),
        "http://shop.test/track-order?free-shipping": ("allow", ["free", "track"]),
        "http://ads-track.test/": ("block", ["ads", "track"]),
        "http://a.test/casino/free": ("allow", ["casino", "free"]),
        "http://a.test/casino/free/win": ("block", ["casino", "free", "win"]),
    }
    assert [(row["verdict"], row["terms"]) for row in judged(spark, cases)] == list(
        cases.values()
    )


def test_handles_edge_case_rows_and_rejects_invalid_verdict(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "warez.test"),
        (2, "warez.test"),
        (3, f"http://É.test/{'a/' * 200_000}xxx"),
    ]
    pages = with_clashing_columns(documents(spark, rows).toDF("page_id", "url"), "host")
    assert collect_tuples(filter_urls(pages), "page_id", "host", "verdict", "row") == [
        (None, "", "allow", "mine"),
        (1, "", "allow", "mine"),
        (2, "", "block", "mine"),
        (2, "", "block", "mine"),
        (3, "É.test", "block", "mine"),
    ]
    assert (
        judged(spark, []) == []
        and judged(spark, ["xxx"], [], {})[0]["verdict"] == "allow"
    )
    with pytest.raises(ValueError):
        filter_urls(pages, [Rule("deny", "test")])
