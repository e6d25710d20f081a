"""Join the call graph with logs, incidents and metrics for service health, impact and root cause analysis."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from signalyard.functions.severity import IS_ERROR
from signalyard.functions.sql import aggregate, extend, quote, select
from signalyard.functions.time import floor_div, from_timestamp
from signalyard.instants import MINUTE
from signalyard.operators import graph
from signalyard.operators.joins import lookup_join
from signalyard.operators.metrics import SERIES_KEY, series_service_expr
from signalyard.operators.ordered import with_previous
from signalyard.operators.union import union_all
from signalyard.workspace import checkpoint, write_table

# Evidence is aggregated per time bucket (slot). An incident uses its own bucket, the previous two and the next one.
_SLOT_DURATION = 15 * MINUTE
_NEARBY_OPENING_SLOTS = "sequence(slot - 1, slot + 2)"

# A service with no evidence gets the prior score; each hop from the incident's service multiplies the score by the decay.
_PRIOR = 0.25
_DECAY_PER_HOP = 0.8


@dataclass(frozen=True)
class NodeNaming:
    """Builds call graph node IDs of the form ``<root>/projects/<project>/services/<service>``."""

    root: str

    def of_parent(self, parent: str = "parent", service: str = "service_name") -> str:
        node_id = f"concat({quote(self.root + '/')}, {parent}, '/services/', {service})"
        return f"IF(startswith({parent}, 'projects/'), {node_id}, NULL)"

    def of_project(
        self, project: str = "project", service: str = "service_name"
    ) -> str:
        return self.of_parent(f"concat('projects/', {project})", service)


def compute_dependency_health(
    calls_df: DataFrame, logs_df: DataFrame, incidents_df: DataFrame, naming: NodeNaming
) -> DataFrame:
    """Enrich each call with the target service's log entry, error and incident counts."""
    target_logs_df = select(logs_df, target_id=naming.of_parent(), is_error=IS_ERROR)
    target_incidents_df = select(
        incidents_df, target_id=naming.of_project(), is_incident="true"
    )
    count_aggs = {
        "target_entries": "count(is_error)",
        "target_errors": "count_if(is_error)",
        "target_open_incidents": "count(is_incident)",
    }
    joined_df = lookup_join(
        calls_df,
        aggregate(
            union_all([target_logs_df, target_incidents_df]),
            ["target_id"],
            **count_aggs,
        ),
        ["target_id"],
    )
    return select(
        joined_df,
        *calls_df.columns,
        **{name: f"coalesce({name}, 0)" for name in count_aggs},
    )


def compute_blast_radius(
    calls_df: DataFrame, incidents_df: DataFrame, naming: NodeNaming
) -> DataFrame:
    """For each service in the graph with an incident, return its transitive dependents and their minimum ``hops``."""
    alerting_df = (
        select(incidents_df, node_id=naming.of_project())
        .distinct()
        .join(graph.get_node_ids(calls_df), "node_id")
    )
    return graph.find_reachable_nodes(graph.reverse_edges(calls_df), alerting_df).toDF(
        "alerting_id", "affected_id", "hops"
    )


def outages(
    calls_df: DataFrame,
    incidents_df: DataFrame,
    naming: NodeNaming,
    max_gap: int = 10 * MINUTE,
) -> DataFrame:
    """Group incidents into outages if they opened within ``max_gap`` of each other on the same or adjacent services.

    A service's incidents within one time bucket of that length always share an outage, so buckets are linked instead
    of incident pairs. An outage's ID is the name of its earliest incident.
    """
    gap_micros = max_gap // 1000
    sort_key = "struct(opened_at, alert_name)"
    node_id = naming.of_project(service="nullif(service_name, '')")
    bucket = floor_div("unix_micros(opened_at)", gap_micros)
    keyed_incidents_df = checkpoint(
        select(incidents_df, "alert_name", "opened_at", node_id=node_id, slot=bucket)
    )
    key_cols = ["node_id", "slot"]
    bucket_aggs = {
        "cell": f"min({sort_key})",
        "last": "max(opened_at)",
        "size": "count(*)",
    }
    buckets_df = write_table(
        aggregate(keyed_incidents_df.dropna(subset=key_cols), key_cols, **bucket_aggs)
    )

    undirected_edges_df = union_all(
        [calls_df, graph.reverse_edges(calls_df)]
    ).withColumnRenamed("source_id", "node_id")
    neighbors_df = union_all(
        [
            buckets_df.join(undirected_edges_df, "node_id"),
            extend(buckets_df, target_id="node_id"),
        ]
    )
    candidates_df = select(
        neighbors_df,
        own="cell",
        own_last="last",
        node_id="target_id",
        slot="explode(array(slot, slot + 1))",
    )
    is_within_gap = (
        f"unix_micros(cell.opened_at) - unix_micros(own_last) <= {gap_micros}"
    )
    links_df = candidates_df.join(buckets_df, key_cols).where(
        f"own <> cell AND {is_within_gap}"
    )
    components_df = graph.connected_components(
        select(links_df, cell="greatest(own, cell)", parent="least(own, cell)"), "cell"
    )

    outage_buckets_df = extend(
        buckets_df.join(components_df, "cell", "left"), outage="nvl(parent, cell)"
    )
    totals_df = aggregate(
        outage_buckets_df,
        ["outage"],
        incidents="sum(size)",
        services="count(DISTINCT node_id)",
    )
    return select(
        lookup_join(
            keyed_incidents_df,
            lookup_join(outage_buckets_df, totals_df, ["outage"]),
            key_cols,
        ),
        *("alert_name", "node_id", "opened_at"),
        outage_id="nvl(outage.alert_name, alert_name)",
        outage_start="nvl(outage.opened_at, opened_at)",
        outage_incidents="nvl(incidents, 1)",
        outage_services="nvl(services, IF(node_id IS NULL, 0, 1))",
    )


def reconcile_calls(
    calls_df: DataFrame, logs_df: DataFrame, naming: NodeNaming
) -> DataFrame:
    """Reconcile the call graph with trace handoffs (consecutive spans that belong to different services).

    An edge's ``status`` is ``confirmed`` if it is in both, ``unmapped`` if only in traces, and ``unobserved`` otherwise.
    """
    node_id = naming.of_parent(service="nullif(service_name, '')")
    span_id = "nullif(span_id, '')"
    span_logs_df = select(
        logs_df, "trace_id", "time_unix_nano", span_id=span_id, node_id=node_id
    ).dropna()
    traced_logs_df = span_logs_df.where("btrim(trace_id, '0') <> ''")
    spans_df = aggregate(
        traced_logs_df, ["trace_id", "span_id", "node_id"], start="min(time_unix_nano)"
    )
    lagged_df = with_previous(spans_df, ["trace_id"], ["start", "span_id", "node_id"])
    handoffs_df = select(
        lagged_df,
        "trace_id",
        "start",
        source_id="previous.node_id",
        target_id="node_id",
    )
    return aggregate(
        union_all([handoffs_df, extend(calls_df, mapped="true")]).where(
            "source_id <> target_id"
        ),
        ["source_id", "target_id"],
        status="IF(count(start) = 0, 'unobserved', IF(count(mapped) = 0, 'unmapped', 'confirmed'))",
        handoffs="count(start)",
        traces="count(DISTINCT trace_id)",
        last_time_unix_nano="max(start)",
    )


def root_causes(
    calls_df: DataFrame,
    incidents_df: DataFrame,
    logs_df: DataFrame,
    samples_df: DataFrame,
    naming: NodeNaming,
    top_n: int | None = None,
) -> DataFrame:
    """Rank root cause candidates for each incident: its own service and any transitive dependency with evidence.

    Candidates are scored on three signals from around the incident's open time: an above-baseline error rate
    (``error_surge``), a gauge deviating from its baseline (``metric_shift``), both in standard deviations, and the
    candidate's ``other_incidents``. Each signal is log-scaled so that none dominates the ``score``, which decays
    with hop count. An incident without a service yields one row with a null candidate. If ``top_n`` is set, only
    that many candidates are returned per incident.
    """
    open_bucket = floor_div(from_timestamp("opened_at"), _SLOT_DURATION)
    keyed_incidents_df = checkpoint(
        select(
            incidents_df, "alert_name", node_id=naming.of_project(), slot=open_bucket
        )
    )
    service_incidents_df = keyed_incidents_df.where("node_id IS NOT NULL")
    signals_df = union_all(
        [
            _score_error_spikes(logs_df, naming),
            _score_metric_shifts(samples_df, naming),
            service_incidents_df,
        ]
    )
    exploded_signals_df = extend(
        signals_df, opening=f"explode({_NEARBY_OPENING_SLOTS})"
    )
    evidence_aggs = {
        "surge": "max(surge)",
        "shift": "max(shift)",
        "opened": "count(alert_name)",
    }
    evidence_df = write_table(
        aggregate(exploded_signals_df, ["node_id", "opening"], **evidence_aggs)
    )

    # Incidents with the same service and bucket share candidates, so deduplicate to score an alert storm only once.
    origins_df = select(
        service_incidents_df, origin_id="node_id", opening="slot"
    ).distinct()
    candidates_df = origins_df.join(
        find_reachable_candidates(calls_df, service_incidents_df, evidence_df),
        "origin_id",
    )
    features_df = extend(
        candidates_df.join(evidence_df, ["node_id", "opening"], "left").where(
            "hops = 0 OR opened IS NOT NULL"
        ),
        error_surge="coalesce(surge, 0)",
        metric_shift="coalesce(shift, 0)",
        other_incidents="coalesce(opened - IF(hops = 0, 1, 0), 0)",
    )
    base_score = (
        f"{_PRIOR}D + log1p(error_surge) + log1p(metric_shift) + log1p(other_incidents)"
    )
    scored_df = extend(
        features_df, score=f"round(({base_score}) * pow({_DECAY_PER_HOP}, hops), 6)"
    )
    rank = "row_number() OVER (PARTITION BY origin_id, opening ORDER BY score DESC, hops, node_id)"
    ranked_df = extend(scored_df, rank=rank, case_key="struct(origin_id, opening)")

    alert_keys_df = select(
        keyed_incidents_df,
        "alert_name",
        case_key="struct(node_id AS origin_id, slot AS opening)",
    )
    return lookup_join(
        alert_keys_df,
        ranked_df if top_n is None else ranked_df.where(f"rank <= {top_n}"),
        ["case_key"],
    ).selectExpr(
        "alert_name",
        "rank",
        "node_id AS suspect_id",
        "hops",
        "error_surge",
        "metric_shift",
        "other_incidents",
        "score",
    )


def find_reachable_candidates(
    calls_df: DataFrame, origins_df: DataFrame, evidence_df: DataFrame
) -> DataFrame:
    """Return each origin and the nodes reachable from it that have evidence at any time, with their ``hops``."""
    # Prune leaf nodes without evidence: they are not candidates and cannot lead to one.
    relevant_nodes_df = union_all(
        [evidence_df.select("node_id"), select(calls_df, node_id="source_id")]
    ).toDF("target_id")
    reachable_df = graph.find_reachable_nodes(
        calls_df.join(relevant_nodes_df.distinct(), "target_id", "left_semi"),
        origins_df,
    )
    candidates_df = reachable_df.where("hops > 0").join(
        evidence_df.select("node_id").distinct(), "node_id", "left_semi"
    )
    return reachable_df.where("hops = 0").unionByName(candidates_df)


def _score_error_spikes(logs_df: DataFrame, naming: NodeNaming) -> DataFrame:
    """Score each service and bucket by its errors above the service's overall rate, in Poisson standard deviations."""
    keyed_logs_df = select(
        logs_df,
        node_id=naming.of_parent(),
        slot=floor_div("time_unix_nano", _SLOT_DURATION),
        is_error=IS_ERROR,
    )
    buckets_df = aggregate(
        keyed_logs_df.dropna(),
        ["node_id", "slot"],
        entries="count(*)",
        errors="count_if(is_error)",
    )
    baseline_error_rate = "sum(errors) OVER (PARTITION BY node_id) / sum(entries) OVER (PARTITION BY node_id)"
    spikes_df = extend(buckets_df, expected=f"entries * {baseline_error_rate}").where(
        "errors > expected"
    )
    return select(
        spikes_df, "node_id", "slot", surge="(errors - expected) / sqrt(expected + 1)"
    )


def _score_metric_shifts(samples_df: DataFrame, naming: NodeNaming) -> DataFrame:
    """Score each service and bucket by how far a gauge's absolute z-score exceeds 2."""
    gauges_df = extend(
        samples_df.where("metric_kind = 'GAUGE'"),
        slot=floor_div("time_unix_nano", _SLOT_DURATION),
    )
    buckets_df = aggregate(gauges_df, [*SERIES_KEY, "slot"], level="avg(value)")
    series_window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)})"
    shifts_df = extend(
        buckets_df,
        shift=f"try_divide(abs(level - avg(level) {series_window}), stddev_pop(level) {series_window}) - 2",
    )
    node_id = naming.of_project(service=series_service_expr("service_name"))
    return select(
        shifts_df.where("shift > 0 AND NOT isnan(shift)"),
        "slot",
        "shift",
        node_id=node_id,
    )
