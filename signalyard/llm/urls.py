"""Classify web pages by URL rules and link-based host reputation, using only Spark expressions.

Trust propagates from trusted hosts along outlinks (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004).
Distrust propagates from blocked hosts back to the hosts that link to them (Krishnan and Raj, "Web Spam Detection with
Anti-Trust Rank", 2006). Both are personalised PageRank and are computed together in one loop.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import (
    aggregate,
    extend,
    extend_without_pushdown,
    first_match,
    lookup,
    quote,
    select,
)
from signalyard.functions.text import extract, lower
from signalyard.llm.frames import join_lookup, materialize_for_join
from signalyard.operators.graph import LinkTable
from signalyard.operators.joins import lookup_join
from signalyard.workspace import write_table

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)

# A site is the last two labels of a hostname, or three for country-code suffixes such as co.uk and com.au.
_SITE_PATTERN = (
    r"(?:\A|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))\z"
)

_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains under a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def condition(self) -> str:
        return f"endswith(concat('.', host), {quote('.' + self.host)}) AND startswith(path, {quote(self.path)})"


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the longest matching ``rule`` and its ``verdict``, or nulls.

    Host and path are empty if the URL is null or has no ``://``. For rules of equal length, block takes precedence.
    """
    rules_by_name: dict[str, UrlRule] = {}
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    ):
        rules_by_name.setdefault(rule.name, rule)
    rule_expr = (
        first_match({name: rule.condition for name, rule in rules_by_name.items()})
        if rules
        else "string(NULL)"
    )
    verdict_expr = (
        lookup("rule", {name: rule.verdict for name, rule in rules_by_name.items()})
        if rules
        else "string(NULL)"
    )
    parsed = pages.withColumns(
        {
            "host": F.expr(_host_expr()),
            "path": F.expr(extract("nvl(url, '')", _HOST_AND_PATH_PATTERN, 2)),
        }
    )
    return parsed.withColumn("rule", F.expr(rule_expr)).withColumn(
        "verdict", F.expr(verdict_expr)
    )


def build_host_edges(pages: DataFrame, *, site_weight: float = 1.0) -> DataFrame:
    """Build the host graph's edge list (``source``, ``target``, ``weight``) from pages with ``url`` and ``html``.

    Each page adds a weight of 1 for each other host it links to. Subdomains of a site usually share an owner, so each
    also gets edges to and from its site with ``site_weight``; 0 omits these edges. Pages without a host or HTML add no
    links, and duplicate pages are counted each time.
    """
    targets_expr = f"transform(regexp_extract_all(nvl(html, ''), {quote(_LINKED_HOST_PATTERN)}), name -> {lower('name')})"
    outlinks = select(
        pages, source=_host_expr(), targets=f"array_distinct({targets_expr})"
    )
    # explode_outer keeps a row for hosts without links, so the same scan of the pages also finds all hosts.
    pairs = select(outlinks, "source", target="explode_outer(targets)")
    link_edges = write_table(
        aggregate(pairs, ["source", "target"], weight="double(count(*))")
    ).where("source != ''")
    sites = extend(
        link_edges.select("source").distinct(), site=extract("source", _SITE_PATTERN)
    ).where("site != ''")
    site_edges = sites.selectExpr(
        "stack(2, source, site, site, source) AS (source, target)",
        f"{site_weight}D AS weight",
    )
    edges = link_edges.unionByName(site_edges).where("source != target AND weight > 0")
    return aggregate(edges, ["source", "target"], weight="sum(weight)")


def build_seeds_from_rules(
    pages: DataFrame, rules: Sequence[UrlRule], blocked_words: Sequence[str]
) -> DataFrame:
    """Derive seeds (``host``, ``trusted``) for use when no curated lists are available.

    A host is blocked if its name, split on dots and hyphens, contains one of ``blocked_words``. Otherwise it is trusted
    if a rule allows any of its pages.
    """
    hosts = aggregate(
        apply_rules(pages.select("url"), rules),
        ["host"],
        allowed="bool_or(verdict = 'allow')",
    )
    blocklist_expr = (
        f"CAST(array({', '.join(map(quote, blocked_words))}) AS ARRAY<STRING>)"
    )
    labelled_hosts = extend_without_pushdown(
        hosts, trusted=f"NOT arrays_overlap(split(host, '[.-]'), {blocklist_expr})"
    )
    return labelled_hosts.where("allowed OR NOT trusted").select("host", "trusted")


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, *, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` within ``steps`` hops of the ``seeds``.

    Every seed adds a score of 1 per iteration, so scores do not shrink as the graph grows. Each edge scales a score by
    ``damping`` times its share of the source's outgoing weight, propagating trust forwards and distrust backwards. A
    host's distrust is therefore the probability that a random walk from it reaches a blocked seed, regardless of how
    many other hosts link to that seed. Trust never propagates into a blocked seed, and distrust never propagates into
    any seed. Seeds are deduplicated; seeds and edges containing nulls are ignored.
    """
    if not 0 < damping < 1 or steps < 0:
        raise ValueError(
            "damping must lie between 0 and 1, and steps must not be negative"
        )
    valid_edges = (
        edges.select("source", "target", "weight").dropna().where("weight > 0")
    )
    edges_with_total = lookup_join(
        valid_edges, aggregate(valid_edges, ["source"], total="sum(weight)"), ["source"]
    )
    bidirectional_expr = "stack(2, true, source, target, false, target, source) AS (trusted, node_id, next_id)"
    transitions = select(
        edges_with_total, bidirectional_expr, share=f"{damping}D * weight / total"
    )
    group_keys = ["trusted", "node_id"]
    scores = seed_scores = write_table(
        select(seeds, "trusted", node_id="host", score="1D").dropna().distinct()
    )
    excluded_targets = select(
        seed_scores, trusted="explode(array(false, NOT trusted))", next_id="node_id"
    )
    links = LinkTable(
        transitions.join(excluded_targets, ["trusted", "next_id"], "left_anti")
    )

    for step in range(1, steps + 1):
        contributions = select(
            links.follow(scores, "trusted"),
            "trusted",
            node_id="next_id",
            score="score * share",
        )
        scores = aggregate(
            contributions.unionByName(seed_scores), group_keys, score="sum(score)"
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = write_table(scores)
    aggregations = {
        "trust": "sum(IF(trusted, score, 0))",
        "distrust": "sum(IF(trusted, 0, score))",
    }
    return aggregate(
        scores.withColumnRenamed("node_id", "host"), ["host"], **aggregations
    )


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    scores: DataFrame,
    *,
    max_distrust: float = 0.5,
) -> DataFrame:
    """Add the columns of :func:`apply_rules` and the host's ``trust`` and ``distrust`` from :func:`propagate_trust`.

    If no rule matches, the ``verdict`` is block when distrust is at least ``max_distrust`` and exceeds trust. Otherwise
    it is allow, including for pages without a host. Each input row produces one output row, including duplicates. The
    added columns overwrite existing ones with the same name, and empty input produces an empty result.
    """
    scored = join_lookup(
        apply_rules(pages, rules), materialize_for_join(scores), host=F.col("host")
    )
    with_defaults = scored.withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust")}
    )
    fallback_expr = (
        f"IF(distrust >= {float(max_distrust)}D AND distrust > trust, 'block', 'allow')"
    )
    return with_defaults.withColumn(
        "verdict", F.coalesce("verdict", F.expr(fallback_expr))
    )


def _host_expr() -> str:
    return lower(extract("nvl(url, '')", _HOST_AND_PATH_PATTERN))
