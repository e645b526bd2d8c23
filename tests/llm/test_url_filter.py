"""Tests for manual site rules, and for mined rules against a brute-force count. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from fleetgauge.llm.association_rules import Pruning, mine_rules
from fleetgauge.llm.jobs import SITE_RULES, url_verdicts
from fleetgauge.llm.url_filter import SiteRule, classify_urls, learn_url_rules
from tests.compare import assert_rows, get_physical_plan, collect_tuples
from tests.fleet import create_df

RULES_SCHEMA = "key string, pattern array<string>, support long, confidence double"


def pages(spark, rows):
    df = create_df(spark, "page_id long, url string", rows).coalesce(2)
    return df.withColumns(
        dict.fromkeys(["host", "verdict", "tokens", "key"], F.lit("mine"))
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = {
        "http://a.NET/x?q=/y#z": ("a.net", "/x", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "https://www.Example.net/en/1": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "://É.example.com/de/\nx://b.org/fr/": (
            "É.example.com",
            "/de/\nx://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        "x://a.org/fr/"
        + "y" * 50_000: ("a.org", "/fr/" + "y" * 50_000, "org/fr/", "allow"),
        "x://ab.org/fr/": ("ab.org", "/fr/", "ab.org/", "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, "")]
    result_df = classify_urls(
        pages(spark, rows),
        [*SITE_RULES, SiteRule("block", "ab.org")],
        create_df(spark, RULES_SCHEMA, []),
    )
    expected = [(page_id, *cases[url]) for page_id, url in set(rows)]
    assert_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_mines_exactly_the_minimal_high_confidence_itemsets(spark):
    rng, examples = random.Random(0), []
    for i in range(400):
        tokens = rng.sample("abcdefghijklmnop", rng.choice([0, 2, 5, 8, 13]))
        positive = (
            {"a", "b"} <= {*tokens}
            or {"c", "d", "e"} <= {*tokens}
            or "f" in tokens
            or rng.random() < 0.05
        )
        examples.append((str(i), tokens, positive))
    match_counts, support = Counter(), Counter()
    for _, tokens, positive in examples:
        for pattern in (
            pattern
            for size in (1, 2, 3)
            for pattern in combinations(sorted(tokens), size)
        ):
            match_counts[pattern] += 1
            support[pattern] += positive
    candidates = [
        pattern
        for pattern, n in support.items()
        if n >= 30 and n / match_counts[pattern] >= 0.99
    ]
    minimal = [
        pattern
        for pattern in candidates
        if not any({*other} < {*pattern} for other in candidates)
    ]
    assert {("f",), ("a", "b"), ("c", "d", "e")} <= {*minimal}

    examples_df = create_df(
        spark, "example string, tokens array<string>, positive boolean", examples
    ).coalesce(2)
    rules_df = mine_rules(examples_df, Pruning(min_examples=30, min_confidence=0.99))
    expected = [
        (list(pattern), support[pattern], support[pattern] / match_counts[pattern])
        for pattern in minimal
    ]
    assert_rows(rules_df.select("pattern", "support", "confidence"), expected)


def test_mined_rules_block_unseen_sites_unless_a_site_rule_allows_them(spark):
    labels = {
        "free-bets": True,
        "free-books": False,
        "no-bets": False,
        "unreviewed": None,
    }
    reviews = [
        (f"http://{name}.site{n}.org/{n}", blocked)
        for name, blocked in labels.items()
        for n in range(20)
    ]
    reviews += [("http://one-page.org/", True)] * 50 + [(None, True)]
    rules_df = learn_url_rules(
        create_df(spark, "url string, blocked boolean", reviews).coalesce(2)
    )
    assert collect_tuples(rules_df, "pattern", "support", "confidence") == [
        (["host:bets", "host:free"], 20, 1.0)
    ]
    cases = {
        "http://BETS.for.free.com/": "block",
        "http://free.com/bets": "allow",
        "http://free-bets.org/fr/": "allow",
        "http://one-page.org/": "allow",
    }
    result_df = classify_urls(
        pages(spark, list(enumerate(cases))), SITE_RULES, rules_df
    )
    assert_rows(result_df.select("url", "verdict"), cases.items())
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_always_co_occurring_tokens_are_mined_as_a_group_and_match_individually(spark):
    path_a, path_b = ("/".join(f"{letter}{i}" for i in range(300)) for letter in "ab")
    paths = {f"{path_a}/{path_b}": True, path_a: False, path_b: False}
    reviews = [
        (f"http://site{n}.org/{path}", blocked)
        for path, blocked in paths.items()
        for n in range(12)
    ]
    rules_df = learn_url_rules(create_df(spark, "url string, blocked boolean", reviews))
    assert collect_tuples(rules_df, "pattern", "support", "confidence") == [
        (["path:a0", "path:b0"], 12, 1.0)
    ]
    cases = {
        "http://x/b7/a299/a5": ["path:a299", "path:b7"],
        f"http://x/{path_a}": None,
    }
    cases[reviews[0][0]] = ["path:a0", "path:b0"]
    assert_rows(
        classify_urls(pages(spark, list(enumerate(cases))), [], rules_df).select(
            "url", "pattern"
        ),
        cases.items(),
    )


def test_job_learns_rules_only_from_labels(spark, tmp_path):
    def get_ids_blocked_by_mined_rules(name, labels):
        pages(spark, list(enumerate(urls))).write.parquet(
            f"{tmp_path}/{name}/pages.parquet"
        )
        create_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        verdicts = collect_tuples(
            url_verdicts(spark, f"{tmp_path}/{name}"), "page_id", "rule", "verdict"
        )
        assert [row[1:] for row in sorted(verdicts)[60:]] == [
            ("example.com/de/", "block")
        ] * 20
        return {
            page_id
            for page_id, rule, verdict in verdicts
            if rule is None and verdict == "block"
        }

    urls = [
        f"http://s{n}.example.com/{path}"
        for path in ("free/bets", "free/x", "no/bets", "de/")
        for n in range(20)
    ]
    assert get_ids_blocked_by_mined_rules("unlabelled", []) == set()
    labels = [
        (page_id, int(page_id >= 8), int(8 <= page_id < 20))
        for page_id in range(60)
        if page_id % 20 < 15
    ]
    assert get_ids_blocked_by_mined_rules("labelled", labels) == set(range(20))


def test_empty_input_produces_no_rules_or_verdicts(spark):
    rules_df = learn_url_rules(create_df(spark, "url string, blocked boolean", []))
    assert (
        rules_df.isEmpty() and classify_urls(pages(spark, []), [], rules_df).isEmpty()
    )
