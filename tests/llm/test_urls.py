"""Tests for URL classification. All URLs are synthetic."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casemill.llm import queries
from casemill.llm.urls import ALLOW, BLOCK, Rule, has_spam_word, classify_urls
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.llm.corpus import create_dataframe, with_clashing_columns

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "label": pa.bool_()})

PARSED_URLS = {
    None: ("", "", None),
    "example.org/es/1": ("", "", None),
    "https://example.org": ("example.org", "", None),
    "https://example.org?a=/es/": ("example.org", "", None),
    "https://WWW.Example.ORG/es/1?a#b": ("www.example.org", "/es/1", "example.org/es/"),
    "https://example.org/ES/1": ("example.org", "/ES/1", "org/"),
    "https://example.org/en/19#/x": ("example.org", "/en/19", "example.org/en/1"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "https://example.org:80/es/": ("example.org:80", "/es/", None),
    "http://É.com/de/a\nb://c.org/": ("É.com", "/de/a\nb://c.org/", "com/de/"),
    "://com/fr/": ("com", "/fr/", "com/fr/"),
    "file:///de/": ("", "/de/", None),
}


def get_url_verdicts(spark, labelled_urls, **options):
    pages = create_dataframe(
        spark, [(n, *row) for n, row in enumerate(labelled_urls)], SCHEMA
    )
    return classify_urls(pages, F.col("label"), **options)


def get_rule_only_verdicts(verdicts_df):
    return verdicts_df.selectExpr(
        *verdicts_df.columns[:4], "nvl2(rule, verdict, NULL) AS verdict"
    )


def test_parses_urls_and_matches_rules(spark, tmp_path):
    pages = pa.table({"page_id": range(len(PARSED_URLS)), "url": list(PARSED_URLS)})
    pq.write_table(pages, tmp_path / "pages.parquet")

    verdicts_df = queries.url_verdicts(spark, str(tmp_path))

    assert [row[1:4] for row in sorted(verdicts_df.collect())] == list(
        PARSED_URLS.values()
    )
    assert_matches_sql(
        get_rule_only_verdicts(verdicts_df), "url_rule_matches", str(tmp_path)
    )
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(verdicts_df))


def test_rule_verdicts_match_sql_on_sample_data(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)

    assert_matches_sql(
        get_rule_only_verdicts(verdicts_df), "url_rule_matches", data_dir
    )


def test_merges_similar_branches_and_blocks_outlier(spark, as_if_large):
    slugs = [a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    sections = {"news": False, "sport": False, "arts": False, "tag": True}
    rows = [
        (f"https://a.test/{section}/{2000 + n % 20}/{slug}", None if n % 10 else is_bad)
        for section, is_bad in sections.items()
        for n, slug in enumerate(slugs)
    ]
    rows += [(f"https://b.test/tag/2001/{slug}", False) for slug in slugs[:20]]

    counts_df = (
        get_url_verdicts(spark, rows).groupBy("host", "template", "verdict").count()
    )

    assert set(counts_df.collect()) == {
        ("a.test", "/*/{n}/*", ALLOW, 1200),
        ("a.test", "/tag/{n}/*", BLOCK, 400),
        ("b.test", "/tag/{n}/*", ALLOW, 20),
    }


def test_branches_split_at_any_depth(spark):
    sections = {"news": False, "sport": False, "arts": False, "tag": True}
    path_prefixes = {"a.test": "/x" * 6, "b.test": "/x" * 300 + "/{}"}
    rows = [
        (f"http://{host}{prefix.format(section + 'z' * n)}/{section}", is_bad)
        for host, prefix in path_prefixes.items()
        for section, is_bad in sections.items()
        for n in range(30)
    ]

    counts_df = (
        get_url_verdicts(spark, rows).groupBy("host", "template", "verdict").count()
    )

    assert set(counts_df.collect()) == {
        (host, f"{prefix.format('*')}/{suffix}", verdict, n)
        for host, prefix in path_prefixes.items()
        for suffix, verdict, n in [("*", ALLOW, 90), ("tag", BLOCK, 30)]
    }


def test_purity_is_smoothed_towards_host_and_global_priors(spark):
    rows = [("http://one.test/", True)] + [("http://many.test/", True)] * 15
    rows += [("http://good.test/", False)] * 60

    verdicts_df = (
        get_url_verdicts(spark, rows)
        .select("host", "verdict", "purity")
        .distinct()
        .orderBy("host")
    )

    assert verdicts_df.collect() == [
        ("good.test", ALLOW, pytest.approx(4 * (0.8 / 64) / 64)),
        ("many.test", BLOCK, pytest.approx((15 + 4 * 15.8 / 19) / 19)),
        ("one.test", ALLOW, pytest.approx((1 + 4 * 1.8 / 5) / 5)),
    ]


def test_rules_override_templates_and_provide_training_labels(spark):
    rows = [(f"http://a.test/item/{n}", None) for n in (*range(100, 140), 2, 3)]
    rules = [Rule(BLOCK, "a.test", "/item/1"), Rule(ALLOW, "test", "/item/3")]

    verdicts = sorted(get_url_verdicts(spark, rows, rules=rules).collect())

    assert [(r.rule, r.verdict) for r in verdicts[-2:]] == [
        (None, BLOCK),
        ("test/item/3", ALLOW),
    ]


def test_handles_null_empty_duplicate_and_deeply_nested_urls(spark):
    deep_url = "http://a.test/0123456789abcdef01/" + "x/" * 50_000
    rows = [(None, None), (1, ""), (2, "http://a.test/casino")] + [(3, deep_url)] * 5
    pages = with_clashing_columns(create_dataframe(spark, rows, SCHEMA))

    verdicts_df = classify_urls(pages, has_spam_word("url")).select(
        "page_id", "template", "verdict"
    )

    assert Counter(verdicts_df.collect()) == {
        (None, "/", ALLOW): 1,
        (1, "/", ALLOW): 1,
        (2, "/*", ALLOW): 1,
        (3, "/*/x/x/x/x/x/**", ALLOW): 5,
    }


def test_empty_input(spark):
    assert get_url_verdicts(spark, []).count() == 0
