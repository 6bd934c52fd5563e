"""Test URL filtering. All URLs are synthetic test data."""

import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from patronlens.llm import url_filter
from patronlens.llm.queries.settings import URL_RULES
from patronlens.llm.url_filter import classify_urls, create_rule_table
from tests.llm.corpora import make_edge_case_documents, table
from tests.support import collect_sorted_values


def pages(urls):
    return table({"page_id": pa.int64(), "url": pa.string()}, enumerate(urls))


def test_classifies_example_urls(spark):
    cases = {
        "https://WWW.Example.COM/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://blog.example.com/en/": (
            "blog.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "x://É.net/fr/http://b.com/\n": (
            "É.net",
            "/fr/http://b.com/\n",
            "net/fr/",
            "block",
        ),
        "http://"
        + "a." * 5000
        + "net/es/": ("a." * 5000 + "net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(pages(cases), create_rule_table(spark, URL_RULES))
    assert [
        row[1:] for row in collect_sorted_values(classified_df, *classified_df.columns)
    ] == list(cases.values())


@pytest.mark.parametrize("colliding", [False, True])
def test_verdicts_match_brute_force_with_and_without_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        original_with_digest = url_filter._with_digest
        monkeypatch.setattr(
            url_filter,
            "_with_digest",
            lambda *args: original_with_digest(*args).withColumn(
                "short_hash", F.lit(0)
            ),
        )
    rng = random.Random(15)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("ab", k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("x/", k=3)))[: rng.randint(0, 4)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(25)
    ]
    host_path_pairs = [generate_host_and_path() for _ in range(200)]

    def find_most_specific_rule(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matching_rules, default=(0, 0, "block", None))[2:]

    pages_df = pages(f"http://{host}{path}" for host, path in host_path_pairs)
    classified_df = classify_urls(
        pages_df, create_rule_table(spark, rules), default="block"
    )
    assert [
        row[1:]
        for row in collect_sorted_values(classified_df, "page_id", "verdict", "rule")
    ] == [find_most_specific_rule(*pair) for pair in host_path_pairs]


def test_handles_edge_case_rows_and_rules(spark):
    pages_df = (
        make_edge_case_documents()
        .withColumnRenamed("doc_id", "page_id")
        .withColumn("url", F.concat(F.lit("x://a/"), "text"))
    )
    rules = [
        ("block", "A", "/one row"),
        ("block", None, "/"),
        (None, "a", "/"),
        ("allow", "a", None),
    ]
    rows = collect_sorted_values(
        classify_urls(pages_df, create_rule_table(spark, rules)),
        "verdict",
        "rule",
        "page_id",
    )
    assert len(rows) == 10
    assert rows[:3] == [("allow", None, None), ("allow", None, 1), ("allow", "a", None)]
    assert rows[-3:] == [("allow", "a", 7), *[("block", "a/one row", 5)] * 2]


def test_uses_default_verdict_without_rules(spark):
    assert collect_sorted_values(
        classify_urls(pages(["http://a.com/"]), create_rule_table(spark, [])), "verdict"
    ) == ["allow"]


def test_rejects_invalid_verdict(spark):
    with pytest.raises(PySparkException, match="neither allows nor blocks"):
        classify_urls(pages([]), create_rule_table(spark, [("blok", "a", "/")]))
