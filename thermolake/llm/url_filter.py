"""URL filtering with allow and block rules, falling back to the link graph if no rule matches.

Rules cover few hosts, but good hosts rarely link to bad ones. *Trust* therefore propagates from
allowed hosts along outgoing links, as personalised PageRank (Gyöngyi et al., 2004), and *distrust*
propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006).

Everything here is a DataFrame operation. Pages are reduced to hosts and host pairs before the
shuffle, and the joins read materialized tables, so Spark can split partitions with skewed hosts.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.folders import Workspace, materialize

ALLOW, BLOCK = "allow", "block"

RULE_SCHEMA = "verdict STRING, host STRING, path STRING"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Maximum number of labels in a DNS name.
_MAX_LABELS = 127

# Steps between extrapolations. This affects the speed of convergence, not the result.
_STEPS_PER_CYCLE = 8


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and the blocking threshold.

    A host's seed trust and distrust are the fractions of its pages that the rules allow and block.
    Each step propagates ``damping`` times the mass a host just received, split by the number of
    linking pages. Scores are not normalised, so they are comparable across crawl sizes: a fully
    blocked host has a distrust of at least 1, and a sole host linking to it at least ``damping``.

    A host and its parent domain are linked in both directions with weight ``domain_weight``; 0 uses
    only hyperlinks. A host is blocked if its distrust reaches ``threshold`` and exceeds its trust.

    Iteration continues until the total error of all scores is at most ``tolerance``. Set ``steps``
    to score only paths up to that length instead.
    """

    damping: float = 0.85
    steps: int | None = None
    domain_weight: float = 1.0
    threshold: float = 0.5
    tolerance: float = 1e-10

    def __post_init__(self) -> None:
        if self.steps is None and not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "the walk needs a damping in [0, 1) and a positive tolerance to end"
            )


def classify_pages(
    pages: DataFrame, rules: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``, and ``rules`` has :data:`RULE_SCHEMA`. A rule
    matches its host and all subdomains by path prefix. The longest match takes precedence, and
    ties resolve to block. Rules with a null field or an unknown verdict are ignored.

    A null url, or one without ``://``, has an empty host and path. Such a page is allowed, like
    any page on an unknown host. Null html has no links.
    """
    parsed_urls = pages.select(
        "page_id", _extract_host(), F.nvl(_extract_url_part(2), F.lit("")).alias("path")
    )
    with Workspace(pages.sparkSession, "hosts") as workspace:
        rules_by_host = workspace.store(
            _collect_rules_by_host(parsed_urls.select("host").distinct(), rules)
        )
        pages_with_rule = materialize(
            _with_matching_rule(parsed_urls, rules_by_host), "ruled-pages"
        )
        seeds = workspace.store(
            pages_with_rule.groupBy("host").agg(
                (F.count_if(F.col("verdict") == ALLOW) / F.count("*")).alias("trust"),
                (F.count_if(F.col("verdict") == BLOCK) / F.count("*")).alias(
                    "distrust"
                ),
            )
        )
        edges = extract_host_links(pages).union(
            _build_domain_edges(seeds, config.domain_weight)
        )
        scores = materialize(
            propagate_trust(seeds, edges, config, workspace), "host-scores"
        )

    trust, distrust = (
        F.coalesce(name, F.lit(0.0)).alias(name) for name in ("trust", "distrust")
    )
    is_distrusted = (distrust >= config.threshold) & (distrust > trust)
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK), F.lit(ALLOW)).alias(
        "verdict"
    )
    scored_pages = pages_with_rule.join(scores, "host", "left")
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, trust, distrust
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return cross-host edges as ``source``, ``target`` and ``weight``, the linking page count."""
    targets = F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    targets = F.array_distinct(F.transform(targets, _ascii_lower))
    return (
        pages.select(
            _extract_host().alias("source"), F.explode_outer(targets).alias("target")
        )
        .where("source != '' AND source != target")
        .groupBy("source", "target")
        .agg(F.count("*").cast("double").alias("weight"))
    )


def propagate_trust(
    seeds: DataFrame, edges: DataFrame, config: PropagationConfig, workspace: Workspace
) -> DataFrame:
    """Sum ``trust`` and ``distrust`` over all steps for each ``host`` reachable from a seed.

    Both scores propagate in one table, with ``is_trust`` marking the direction. Each step joins
    only the previous step's frontier and is materialized, so losing an executor costs one step.
    """
    transitions = workspace.store(edges).selectExpr(
        "stack(2, true, source, target, false, target, source) AS (is_trust, host, next)",
        "weight",
    )
    totals = workspace.store(
        transitions.groupBy("is_trust", "host").agg(F.sum("weight").alias("total"))
    )
    share = (config.damping * F.col("weight") / F.col("total")).alias("share")
    transitions = transitions.join(totals, ["is_trust", "host"]).select(
        "is_trust", "host", "next", share
    )
    transitions = workspace.store(transitions)

    initial = seeds.selectExpr(
        "host", "stack(2, true, trust, false, distrust) AS (is_trust, mass)"
    )
    initial = initial.where("mass > 0")
    if config.steps is None:
        contributions = _walk_until_converged(initial, transitions, config, workspace)
    else:
        contributions = _compute_step_masses(
            initial, transitions, config.steps, workspace
        )

    # Round so that floating-point summation order cannot break a tie.
    return (
        reduce(DataFrame.unionByName, contributions)
        .groupBy("host")
        .agg(
            F.expr("round(sum(if(is_trust, mass, 0)), 9) AS trust"),
            F.expr("round(sum(if(is_trust, 0, mass)), 9) AS distrust"),
        )
    )


def _compute_step_masses(
    initial: DataFrame, transitions: DataFrame, steps: int, workspace: Workspace
) -> list[DataFrame]:
    """Return ``initial``, followed by the mass each host receives in each of the next ``steps``."""
    step_masses = [initial]
    while len(step_masses) <= steps and not step_masses[-1].isEmpty():
        messages = step_masses[-1].join(transitions, ["is_trust", "host"])
        messages = messages.groupBy(F.col("next").alias("host"), "is_trust")
        step_masses.append(
            workspace.store(messages.agg(F.expr("sum(mass * share) AS mass")))
        )
    return step_masses


def _walk_until_converged(
    initial: DataFrame,
    transitions: DataFrame,
    config: PropagationConfig,
    workspace: Workspace,
) -> list[DataFrame]:
    """Return masses that sum to the limit of the walk from ``initial``, within the tolerance.

    For any step weights that sum to 1, the walk from the first step equals the walk from the
    weighted sum of the step masses, the *residual*, plus each step's mass times the weights of all
    later steps. Putting all weight on the last step is plain iteration. Reduced rank extrapolation
    (Sidi, 2008) picks weights under which the masses cancel, and is used only if it leaves a
    smaller residual. Either way, the error is at most the residual's L1 norm over ``1 - damping``.
    """
    contributions, residual = [], initial
    while True:
        step_masses = _compute_step_masses(
            residual, transitions, _STEPS_PER_CYCLE, workspace
        )
        pivoted = workspace.store(_pivot_step_masses(step_masses))
        candidate_weights = np.eye(len(step_masses))[-1], _solve_extrapolation_weights(
            pivoted, len(step_masses)
        )
        residual_norms = _collect_sums(
            pivoted,
            [f"abs({_weighted_sum_sql(weights)})" for weights in candidate_weights],
        )
        weights = candidate_weights[int(residual_norms[1] < residual_norms[0])]
        contribution, residual = (
            pivoted.selectExpr(
                "host", "is_trust", f"{_weighted_sum_sql(factors)} AS mass"
            ).where("mass != 0")
            for factors in (1 - weights.cumsum(), weights)
        )
        contributions.append(contribution)
        if not np.isfinite(residual_norms[0]):
            raise ValueError("seeds and weights must be finite")
        if min(residual_norms) <= config.tolerance * (1 - config.damping):
            return [*contributions, residual]


def _pivot_step_masses(step_masses: list[DataFrame]) -> DataFrame:
    """Pivot the step masses into columns ``wave_0``, ``wave_1`` and so on."""
    indexed_dfs = (
        df.withColumn("step", F.lit(step)) for step, df in enumerate(step_masses)
    )
    mass_aggs = (
        F.expr(f"sum(if(step = {n}, mass, 0)) AS wave_{n}")
        for n in range(len(step_masses))
    )
    return (
        reduce(DataFrame.unionByName, indexed_dfs)
        .groupBy("host", "is_trust")
        .agg(*mass_aggs)
    )


def _solve_extrapolation_weights(pivoted: DataFrame, num_steps: int) -> np.ndarray:
    """Solve for step weights that sum to 1 and approximately minimise the residual's L2 norm."""
    pairs = np.triu_indices(num_steps)
    sums = _collect_sums(pivoted, [f"wave_{a} * wave_{b}" for a, b in zip(*pairs)])
    gram_matrix = np.zeros((num_steps, num_steps))
    gram_matrix[pairs] = gram_matrix.T[pairs] = sums / (sums.max() or 1)
    # The ridge term keeps the system solvable when the step masses are collinear.
    weights = np.linalg.solve(
        gram_matrix + 1e-13 * np.eye(num_steps), np.ones(num_steps)
    )
    return weights / weights.sum()


def _weighted_sum_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight:.17e}D * wave_{step}" for step, weight in enumerate(weights)
    )


def _collect_sums(df: DataFrame, exprs: list[str]) -> np.ndarray:
    return np.array(df.selectExpr(*(f"nvl(sum({expr}), 0D)" for expr in exprs)).first())


def _build_domain_edges(hosts: DataFrame, weight: float) -> DataFrame:
    """Build bidirectional edges between each domain and its parent, up to second-level domains."""
    domains = hosts.select(F.explode(_domain_suffixes("host")).alias("name")).distinct()
    return (
        domains.withColumn("parent", F.regexp_extract("name", r"(?s)\.([^.]*\..*)", 1))
        .where("parent != ''")
        .selectExpr("stack(2, name, parent, parent, name) AS (source, target)")
        .withColumn("weight", F.lit(float(weight)))
        .where("weight > 0")
    )


def _collect_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each ``host`` and its parent domains, highest precedence first."""
    valid_rules = (
        rules.select("verdict", _ascii_lower(F.col("host")).alias("domain"), "path")
        .where(F.col("verdict").isin(ALLOW, BLOCK))
        .dropna()
    )
    name = F.concat("domain", "path")
    rule = F.struct(
        F.length(name).alias("length"), "verdict", name.alias("name"), "path"
    )
    return (
        hosts.withColumn("domain", F.explode(_domain_suffixes("host")))
        .join(valid_rules, "domain")
        .groupBy("host")
        .agg(F.sort_array(F.collect_set(rule), asc=False).alias("rules"))
    )


def _with_matching_rule(parsed_urls: DataFrame, rules_by_host: DataFrame) -> DataFrame:
    matching_rules = F.filter(
        "rules", lambda rule: F.startswith(F.col("path"), rule["path"])
    )
    joined = parsed_urls.join(rules_by_host, "host", "left").withColumn(
        "best", F.get(matching_rules, 0)
    )
    return joined.selectExpr(
        "page_id", "host", "path", "best.name AS rule", "best.verdict"
    )


def _domain_suffixes(host: str) -> Column:
    """Return the host and all its parent domains, e.g. ``c``, ``b.c`` and ``a.b.c``."""
    num_labels = F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(_MAX_LABELS))
    return F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda count: F.call_function(
            "substring_index", F.col(host), F.lit("."), -count
        ),
    )


def _extract_host() -> Column:
    return F.nvl(_ascii_lower(_extract_url_part(1)), F.lit("")).alias("host")


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
