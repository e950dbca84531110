"""Test URL rule matching against a brute-force reference. All hosts are fictitious."""

import random

from tests.comparing import assert_same_rows
from tests.llm.helpers import sort_nulls_last, fetch_sql_rows, table
from tillframe import runtime
from tillframe.llm import queries
from tillframe.llm.url_filter import apply_url_rules, build_rule_table

PAGES_SCHEMA = "page_id long, url string"


def test_matches_brute_force_with_prefix_collisions_and_no_broadcast(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(16)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    def build_expected_row(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        ranked = [
            (len(h + p), verdict == "block", len(h), h + p, verdict)
            for verdict, h, p in matching_rules
        ]
        return (host, path, *max(ranked, default=(None, "block"))[-2:])

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path()) for _ in range(150)
    ]
    host_paths = [generate_host_path() for _ in range(500)]
    pages_df = table(
        spark,
        [(i, f"http://{host}{path}?x") for i, (host, path) in enumerate(host_paths)],
        PAGES_SCHEMA,
    )
    result_df = apply_url_rules(
        pages_df,
        table(spark, rules, "verdict string, host string, path string"),
        "block",
        prefix_bytes=1,
    )
    assert [row[2:] for row in sort_nulls_last(result_df, "page_id")] == [
        build_expected_row(*host_path) for host_path in host_paths
    ]


def test_handles_edge_case_rows(spark):
    cases = [
        (None, "", "", None),
        ("example.org/es/", "", "", None),
        (
            "https://WWW.Example.ORG/en/12?a=http://b.com/de/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        ("http://notexample.org/es/#x", "notexample.org", "/es/", "org/"),
        ("http://example.org?/es/", "example.org", "", None),
        ("://Ä.com/DE/\n", "Ä.com", "/DE/\n", None),
        ("x://any.test", "any.test", "", "test"),
        (
            f"x://{'a.' * 50_000}com/de/{'b' * 50_000}",
            f"{'a.' * 50_000}com",
            f"/de/{'b' * 50_000}",
            "com/de/",
        ),
    ]
    rules_with_nulls = [
        ("block", "test", None),
        ("block", None, "/"),
        (None, "com", "/"),
    ]
    rules_df = build_rule_table(spark, [*queries.URL_RULES * 2, *rules_with_nulls])
    pages_df = table(
        spark,
        [(None, case[0], 1, 2) for case in cases * 2],
        f"{PAGES_SCHEMA}, digest int, host int",
    )
    assert_same_rows(
        apply_url_rules(pages_df, rules_df)
        .where("digest = 1")
        .select("url", "host", "path", "rule"),
        cases * 2,
    )
    assert {
        row.verdict
        for row in apply_url_rules(pages_df, build_rule_table(spark, [])).collect()
    } == {"allow"}
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []


def test_query_matches_reference_sql(spark, small_folder):
    expected = fetch_sql_rows(small_folder, "pages", queries.URL_VERDICTS_SQL)
    assert_same_rows(queries.url_verdicts(spark, small_folder), expected)
