"""All URLs are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from lanewise.llm.queries import URL_RULES
from lanewise.llm.url_filter import (
    TreeSettings,
    learn_templates,
    seed_label,
    with_url_verdict,
)
from tests.comparison import index_by_key
from tests.llm.corpus import table

URL_RULE_CASES = {
    "https://WWW.Example.ORG/es/1?x=/y#z": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://É.com/de/a\nb": ("É.com", "/de/a\nb", "com/de/", "block"),
    "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "x://com/DE/://b.org/": ("com", "/DE/://b.org/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "a://b" + "/1" * 20_000: ("b", "/1" * 20_000, None, "allow"),
}


def test_longest_matching_rule_determines_verdict(spark):
    pages = table(spark, "url string", [(url,) for url in URL_RULE_CASES] * 2)
    pages = pages.withColumns(
        {name: F.lit(3) for name in ("host", "shape", "rejected")}
    )
    templates = learn_templates(
        pages, seed_label(F.col("url"), URL_RULES), TreeSettings(levels=2)
    )
    rows = with_url_verdict(pages, templates, URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == URL_RULE_CASES
    assert [row["shape"] for row in rows] == [3] * 2 * len(URL_RULE_CASES)


def test_templates_generalise_merge_and_reject(spark):
    slugs = [f"{a}{b}" for a in "klmnop" for b in "qrstu"]
    rows = [(f"a://h/news/{n}", False) for n in range(30)]
    rows += [(f"a://h/tag/{slug}", True) for slug in slugs]
    rows += [(f"a://h/label/{slug}", slug > "kr") for slug in slugs]
    rows += [(f"a://h/about/{n}", None) for n in range(9)]
    rows += [
        ("a://h/tag/unlabelled", None),
        ("a://other/tag/x", None),
        ("a://tiny/x", True),
    ]
    pages = table(spark, "url string, bad boolean", rows)
    rows_by_url = index_by_key(
        with_url_verdict(pages, learn_templates(pages, F.col("bad"))), "url"
    )
    paths = ["h/news/7", "h/tag/unlabelled", "h/about/1", "other/tag/x", "tiny/x"]
    urls = [f"a://{path}" for path in paths]
    assert [(rows_by_url[url].template, rows_by_url[url].verdict) for url in urls] == [
        ("/news/{n}", "allow"),
        ("/{label|+1}/*", "block"),
        ("/about/{n}", "allow"),
        ("/*/*", "allow"),
        ("/*", "allow"),
    ]
    host_purity = (58 + 4 * 0.5) / (90 + 4)
    assert rows_by_url["a://h/news/7"].purity == pytest.approx(
        4 * (4 * host_purity / 34) / 34
    )


def test_empty_input_returns_no_verdicts(spark):
    pages = table(spark, "url string", [])
    assert with_url_verdict(pages, learn_templates(pages, F.lit(True))).collect() == []
