"""Tests for URL filtering and trust propagation. All hosts and pages are synthetic."""

from random import Random

import numpy as np
import pytest

from tests.llm import corpora
from thermolake.folders import Workspace
from thermolake.llm.plans import URL_RULES
from thermolake.llm.url_filter import (
    RULE_SCHEMA,
    PropagationConfig,
    extract_host_links,
    classify_pages,
    propagate_trust,
)

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def create_linked_pages(spark, links_by_host):
    """Create a DataFrame with one page per host, each linking to its target hosts."""
    pages = [
        (
            page_id,
            f"https://{host}/",
            "".join(f'<a href="http://{target}/x">x</a>' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links_by_host.items())
    ]
    return spark.createDataFrame(pages, PAGE_SCHEMA)


def test_fixed_step_scores_match_personalised_pagerank_partial_sums(spark):
    rng, num_hosts = Random(1), 30
    weights = np.zeros((num_hosts, num_hosts))
    for _ in range(70):
        weights[tuple(rng.sample(range(num_hosts), 2))] += rng.randint(1, 3)
    seed_vectors = np.array(
        [[rng.choice([0, 0, 0, 0.5, 1]) for _ in range(num_hosts)] for _ in range(2)]
    )
    edges = [
        (str(src), str(dst), float(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    seeds = [
        (str(host), *scores) for host, scores in enumerate(seed_vectors.T.tolist())
    ]
    with Workspace(spark, "test") as workspace:
        score_rows = propagate_trust(
            spark.createDataFrame(seeds, "host STRING, trust DOUBLE, distrust DOUBLE"),
            spark.createDataFrame(edges, "source STRING, target STRING, weight DOUBLE"),
            PropagationConfig(damping=0.7, steps=4),
            workspace,
        ).collect()

    actual = np.zeros((2, num_hosts))
    for host, *scores in score_rows:
        actual[:, int(host)] = scores
    for scores, seed_vector, adjacency in zip(
        actual, seed_vectors, (weights, weights.T)
    ):
        transition = (
            0.7 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
        expected = sum(
            seed_vector @ np.linalg.matrix_power(transition, power)
            for power in range(5)
        )
        assert scores == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("extra_links", [0, 40])
def test_scores_converge_to_personalised_pagerank(spark, extra_links):
    rng, num_hosts = Random(2), 20
    weights = np.eye(num_hosts, k=1)
    for _ in range(extra_links):
        weights[tuple(rng.sample(range(num_hosts), 2))] += rng.randint(1, 3)
    seed_vectors = np.eye(num_hosts)[[0, -1]]
    edges = [
        (str(src), str(dst), float(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    seeds = [
        (str(host), *scores) for host, scores in enumerate(seed_vectors.T.tolist())
    ]
    with Workspace(spark, "test") as workspace:
        score_rows = propagate_trust(
            spark.createDataFrame(seeds, "host STRING, trust DOUBLE, distrust DOUBLE"),
            spark.createDataFrame(edges, "source STRING, target STRING, weight DOUBLE"),
            PropagationConfig(),
            workspace,
        ).collect()

    actual = np.zeros((2, num_hosts))
    for host, *scores in score_rows:
        actual[:, int(host)] = scores
    for scores, seed_vector, adjacency in zip(
        actual, seed_vectors, (weights, weights.T)
    ):
        transition = (
            0.85 * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        )
        assert scores == pytest.approx(
            np.linalg.solve(np.eye(num_hosts) - transition.T, seed_vector), abs=1e-9
        )


def test_blocks_host_that_reaches_threshold_in_late_iteration(spark):
    pages_df = create_linked_pages(spark, {f"{name}.one.test": [] for name in "abcde"})
    rules_df = spark.createDataFrame([("block", "a.one.test", "/")], RULE_SCHEMA)
    sibling_pages = classify_pages(pages_df, rules_df).where("rule IS NULL").collect()
    assert [page.verdict for page in sibling_pages] == ["block"] * 4
    assert sibling_pages[0].distrust == pytest.approx(
        0.85**2 / (1 - 0.85**2) / 5, abs=1e-9
    )


@pytest.mark.parametrize("options", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_rejects_non_terminating_propagation_config(options):
    with pytest.raises(ValueError, match="to end"):
        PropagationConfig(**options)


def test_blocks_hosts_linking_to_blocked_hosts_unless_trusted(spark):
    links_by_host = {
        "good.test": ["news.test"],
        "news.test": ["scam.test"],
        "spam.test": ["victim.test"],
        "scam.test": [],
        "farm.test": ["spam.test"],
        "feeder.test": ["farm.test"],
        "victim.test": [],
        "alone.test": ["alone.test"],
    }
    rules = [
        ("allow", "good.test", "/"),
        ("block", "spam.test", "/"),
        ("block", "SCAM.test", ""),
    ]
    rules = spark.createDataFrame(rules, RULE_SCHEMA)

    def get_blocked_hosts(config):
        classified_pages = classify_pages(
            create_linked_pages(spark, links_by_host), rules, config
        ).collect()
        return {
            page.host.removesuffix(".test")
            for page in classified_pages
            if page.verdict == "block"
        }

    assert get_blocked_hosts(PropagationConfig()) == {"spam", "scam", "farm", "feeder"}
    assert get_blocked_hosts(PropagationConfig(threshold=0.8)) == {
        "spam",
        "scam",
        "farm",
    }


@pytest.mark.parametrize(("weight", "is_reached"), [(1.0, True), (0.0, False)])
def test_distrust_propagates_to_hosts_in_same_domain(spark, weight, is_reached):
    pages_df = create_linked_pages(
        spark, {"bad.one.test": [], "other.one.test": [], "other.two.test": []}
    )
    rules_df = spark.createDataFrame([("block", "bad.one.test", "/")], RULE_SCHEMA)
    verdicts_df = classify_pages(
        pages_df, rules_df, PropagationConfig(steps=2, domain_weight=weight)
    )
    assert [page.distrust > 0 for page in sorted(verdicts_df.collect())] == [
        True,
        is_reached,
        False,
    ]


def test_links_are_counted_once_per_page(spark):
    html = """<A class=x HREF='HTTPS://B.test/1'> <a href="https://b.test?2"> <a href=//c.test>
              <a href="/local"> <a href="http://a.test/self"> <img src="http://d.test/">
              <a data-href="http://e.test/"> <a href="mailto:x@f.test">"""
    pages = [(1, "http://a.test/", html), (2, "http://a.test/2", html), (3, None, html)]
    actual = extract_host_links(spark.createDataFrame(pages, PAGE_SCHEMA)).collect()
    assert sorted(actual) == [("a.test", "b.test", 2.0), ("a.test", "c.test", 2.0)]


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?b#c",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?to=/en/", "example.com", "", None),
        ("x://net/fr/a://b/", "net", "/fr/a://b/", "net/fr/"),
        ("http://É.org:80/a\nb#/c", "É.org:80", "/a\nb", None),
        ("http://tie.test/", "tie.test", "/", "tie.test/"),
        (f"http://{'a.' * 300}com/", f"{'a.' * 300}com", "/", "com/"),
        ("example.com/en/", "", "", None),
        ("://", "", "", None),
        (None, "", "", None),
    ]
    pages = [(page_id, case[0], None) for page_id, case in enumerate(cases)]
    pages += [pages[1], (None, None, "<a " * 100_000)]
    conflicting_rules = [("allow", "tie.test", "/"), ("block", "tie.test", "/")]
    invalid_rules = [
        (None, "org", ""),
        ("block", None, ""),
        ("block", "com", None),
        ("maybe", "", ""),
    ]
    verdicts_df = classify_pages(
        corpora.with_clashing_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        spark.createDataFrame(
            [*URL_RULES, *URL_RULES, *conflicting_rules, *invalid_rules], RULE_SCHEMA
        ),
        PropagationConfig(steps=1, domain_weight=0),
    )
    block_rules = {"example.com/en/", "net/fr/", "tie.test/"}
    expected = [
        (page_id, *case[1:], "block" if case[3] in block_rules else "allow")
        for page_id, case in enumerate(cases)
    ]
    expected += [expected[1], (None, "", "", None, "allow")]
    actual = verdicts_df.drop("trust", "distrust").collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)


def test_handles_empty_pages_and_rules(spark):
    empty_rules_df = spark.createDataFrame([], RULE_SCHEMA)
    assert classify_pages(create_linked_pages(spark, {}), empty_rules_df).isEmpty()
    assert (
        classify_pages(
            create_linked_pages(spark, {"a.test": ["b.test"]}), empty_rules_df
        )
        .first()
        .verdict
        == "allow"
    )
