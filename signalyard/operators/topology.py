"""Build node, edge and dependency tables and the fleet's call graph from service-graph snapshots."""

from pyspark.sql import DataFrame

from signalyard import schemas
from signalyard.functions import text
from signalyard.functions.json import (
    OBJECT,
    Json,
    fields_to_json,
    merge_json_objects,
    parse_objects,
    null_if_empty_object,
)
from signalyard.functions.sql import (
    aggregate,
    coalesce,
    extend,
    is_in,
    quote,
    select,
    struct,
)
from signalyard.operators.joins import lookup_join
from signalyard.operators.ordered import last_per_key, with_previous
from signalyard.operators.records import fail_on_invalid_rows, get_valid_rows
from signalyard.operators.topology_messages import (
    SERVICE_LABEL,
    TRAFFIC_TYPE,
    decode_snapshots,
)
from signalyard.workspace import checkpoint, checkpoint_and_measure

# A project's current snapshot is the one that sorts last by these columns.
SNAPSHOT_ORDER = ("taken_at", "snapshot_id")

# Labels shared by every service, so they cannot be used to infer its type.
_GENERIC_LABELS = ("Base/Resource", SERVICE_LABEL)

SERVICE_COLUMNS = ("service_name", "service_type", "environment", "attributes")

_PROPERTIES = Json("_properties")


def decode_graphs(snapshots: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Decode each snapshot's ``content`` into ``graph``, checkpointing the result to avoid decoding it again.

    A malformed snapshot fails the job unless a ``quarantine`` folder is given to record it in.
    """
    decoded, stats = checkpoint_and_measure(
        decode_snapshots(snapshots), malformed="count_if(graph IS NULL)"
    )
    validated = extend(decoded, reason="IF(graph IS NULL, 'malformed', NULL)")
    if quarantine is not None:
        return get_valid_rows(
            validated, "topology snapshot", quarantine, *decoded.drop("graph").columns
        )
    if stats.malformed:
        # Fail fast here rather than in every downstream stage that reads the graphs.
        fail_on_invalid_rows(
            validated.where("graph IS NULL"), "topology snapshot", decoded.columns[0]
        ).first()
    return decoded


def get_current_graphs(snapshots: DataFrame) -> DataFrame:
    """Return each project's latest well-formed snapshot, decoded as in :func:`decode_graphs`.

    Older snapshots are decoded only for projects whose latest snapshot is malformed.
    """
    latest, stats = checkpoint_and_measure(
        _decode_latest_snapshots(snapshots), malformed="count_if(graph IS NULL)"
    )
    if not stats.malformed:
        return latest
    return latest.where("graph IS NOT NULL").unionByName(
        checkpoint(_get_fallback_graphs(snapshots, latest))
    )


def get_current_graphs_lazy(snapshots: DataFrame) -> DataFrame:
    """Lazy :func:`get_current_graphs` for views: runs no action and lets ``project`` filters push down to the scan."""
    latest = _decode_latest_snapshots(snapshots)
    return latest.where("graph IS NOT NULL").unionByName(
        _get_fallback_graphs(snapshots, latest)
    )


def _decode_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    return decode_snapshots(last_per_key(snapshots, ["project"], SNAPSHOT_ORDER))


def _get_fallback_graphs(snapshots: DataFrame, latest: DataFrame) -> DataFrame:
    history = snapshots.join(
        latest.where("graph IS NULL").select("project"), "project", "left_semi"
    )
    return last_per_key(
        decode_snapshots(history).where("graph IS NOT NULL"),
        ["project"],
        SNAPSHOT_ORDER,
    )


def _explode_elements(graphs: DataFrame, kind: str) -> DataFrame:
    exploded = graphs.selectExpr(
        "project", "snapshot_id", f"posexplode(graph.{kind}) AS (position, _element)"
    )
    return exploded.selectExpr("project", "snapshot_id", "position", "_element.*")


def _with_properties(elements: DataFrame) -> DataFrame:
    return parse_objects(elements, "properties", OBJECT, _PROPERTIES.sql)


def _attributes(**reserved: str) -> str:
    """Build SQL that merges an element's ``reserved`` attributes, labels and non-conflicting properties into JSON."""
    reserved["_app_topology_labels"] = "IF(size(labels) > 0, labels, NULL)"

    def has_no_conflict(name: str) -> str:
        return " AND ".join(
            f"({name} <> {quote(key)} OR {value} IS NULL)"
            for key, value in reserved.items()
        )

    properties = f"IF(contains(properties, '_app_topology_'), {_PROPERTIES.only(has_no_conflict).members_json}, properties)"
    return null_if_empty_object(
        merge_json_objects(fields_to_json(reserved), properties)
    )


def _name_from_id(node_id: str) -> str:
    """Build SQL for the suffix after an id's last ``/`` or ``:``, falling back to the full id if it is empty."""
    suffix = f"substring_index(substring_index({node_id}, '/', -1), ':', -1)"
    return coalesce(text.non_empty(suffix), text.non_empty(node_id))


def nodes(graphs: DataFrame) -> DataFrame:
    """Return one row per node, keyed by ``snapshot_id`` and ``position``, with its service and attributes."""
    node_columns = (
        "project",
        "snapshot_id",
        "position",
        "node_id",
        "labels",
        "non_finite",
    )
    return with_services(_explode_elements(graphs, "nodes")).selectExpr(
        *node_columns, *SERVICE_COLUMNS
    )


def with_services(nodes: DataFrame) -> DataFrame:
    """Add the :data:`SERVICE_COLUMNS` to rows with a ``node_id``, ``labels`` and ``properties``."""
    type_label = f"try_element_at(filter(labels, _label -> NOT {is_in('_label', _GENERIC_LABELS)}), -1)"
    service_type = coalesce(
        text.regex_replace(type_label, r"\ABase/", ""),
        _PROPERTIES.first_string("Base/resourceType", "resourceType"),
    )
    display_name = _PROPERTIES.first_string("Base/displayName", "displayName", "name")
    return extend(
        _with_properties(nodes),
        service_name=coalesce(text.non_empty(display_name), _name_from_id("node_id")),
        service_type=text.non_empty(service_type),
        environment=text.non_empty(
            _PROPERTIES.first_string("Base/environment", "environment")
        ),
        attributes=_attributes(_app_topology_id=text.non_empty("node_id")),
    )


def edges(graphs: DataFrame) -> DataFrame:
    """Return one row per edge, keyed by ``snapshot_id`` and ``position``, with its attributes and ``error_rate``."""
    return select(
        _with_properties(_explode_elements(graphs, "edges")),
        *(
            "project",
            "snapshot_id",
            "position",
            "source_id",
            "target_id",
            "edge_type",
            "labels",
            "non_finite",
        ),
        error_rate=_PROPERTIES["errorRate"].number,
        attributes=_attributes(),
    )


def build_endpoint_lookup(nodes: DataFrame, *columns: str) -> DataFrame:
    """Return the last node per snapshot and non-empty id, with the given ``columns`` in a ``node`` struct."""
    last_node = f"max_by(struct({', '.join(columns)}), position)"
    return aggregate(
        nodes.where("node_id <> ''"),
        ["project", "snapshot_id", "node_id"],
        node=last_node,
    )


def join_endpoints(edges: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Add ``source`` and ``target`` structs with the given ``columns`` of each edge's endpoint nodes.

    An endpoint resolves to the snapshot's last node with that id. All edges are preserved; an endpoint with no
    matching node or an empty id is null.
    """
    lookup = build_endpoint_lookup(nodes, *columns).drop("project")
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges,
            lookup.toDF("snapshot_id", f"{endpoint}_id", endpoint),
            ["snapshot_id", f"{endpoint}_id"],
        )
    return edges


def build_service_dependencies(graphs: DataFrame) -> DataFrame:
    """Return ``project``, ``snapshot_id``, ``position`` and the 17 dependency columns for every edge.

    Snapshots are point-in-time, so the window and counter columns that other providers populate are null.
    """
    joined = join_endpoints(edges(graphs), nodes(graphs), *SERVICE_COLUMNS)
    return select(joined, "project", "snapshot_id", "position", **dependency_columns())


def build_service_dependencies_lazy(snapshots: DataFrame) -> DataFrame:
    """Lazy :func:`build_service_dependencies` over the current graphs, for views.

    A view is not materialized, so each side of a join would decode the snapshots again. Instead, nodes and edge
    endpoints are exploded into one table and matched with a window over their id. No group is larger than its snapshot.
    """

    def build_role_array(
        kind: str, role: str, endpoint_id: str, **overrides: str
    ) -> str:
        defaults = {
            "role": quote(role),
            "position": "_at",
            "end_id": endpoint_id,
            "node_id": "''",
            "edge_type": "''",
        }
        defaults |= {"labels": "_each.labels", "properties": "_each.properties"}
        return (
            f"transform(graph.{kind}, (_each, _at) -> {struct(defaults | overrides)})"
        )

    def pivot_role(role: str, column: str) -> str:
        return f"max(IF(role = {quote(role)}, {column}, NULL))"

    role_arrays = (
        build_role_array("nodes", "node", "_each.node_id", node_id="_each.node_id"),
        build_role_array(
            "edges", "source", "_each.source_id", edge_type="_each.edge_type"
        ),
        build_role_array(
            "edges", "target", "_each.target_id", labels="NULL", properties="'{}'"
        ),
    )
    key = ["project", "snapshot_id"]
    by_snapshot = get_current_graphs_lazy(snapshots).repartition(*key)
    elements = with_services(
        by_snapshot.selectExpr(*key, f"inline(concat({', '.join(role_arrays)}))")
    )
    last_node = f"max_by(struct({', '.join(SERVICE_COLUMNS)}), IF(node_id <> '', position, NULL))"
    endpoints = extend(
        elements, node=f"{last_node} OVER (PARTITION BY {', '.join(key)}, end_id)"
    ).where("role <> 'node'")
    resolved_edges = aggregate(
        endpoints,
        [*key, "position"],
        **{endpoint: pivot_role(endpoint, "node") for endpoint in ("source", "target")},
        **{
            f"{endpoint}_id": pivot_role(endpoint, "end_id")
            for endpoint in ("source", "target")
        },
        **{
            column: pivot_role("source", column)
            for column in ("edge_type", "attributes")
        },
    )
    return select(resolved_edges, *key, "position", **dependency_columns())


def dependency_columns() -> dict[str, str]:
    """Return SQL for the 17 dependency columns, given ``source`` and ``target`` structs of :data:`SERVICE_COLUMNS`."""
    columns = {
        "provider": quote(schemas.PROVIDER),
        "source_service": coalesce("source.service_name", _name_from_id("source_id")),
        "target_service": coalesce("target.service_name", _name_from_id("target_id")),
        "source_type": "source.service_type",
        "target_type": "target.service_type",
        "edge_type": f"IF(edge_type = {quote(TRAFFIC_TYPE)}, 'sends traffic to', nullif(edge_type, ''))",
        "environment": "coalesce(source.environment, target.environment)",
        "source_attributes": "source.attributes",
        "target_attributes": "target.attributes",
        "edge_attributes": "attributes",
    }
    return schemas.fill_missing_columns(schemas.DEPENDENCIES, columns)


def build_call_graph(graphs: DataFrame) -> DataFrame:
    """Build the call graph: one row per source and target pair of discovered services linked by a traffic edge.

    ``edge_count`` is the number of stored edges for the pair, and ``error_rate`` is their maximum error rate.
    """
    flagged_nodes = extend(
        _explode_elements(graphs, "nodes"),
        is_service=f"array_contains(labels, {quote(SERVICE_LABEL)})",
    )
    traffic_edges = edges(graphs).where(f"edge_type = {quote(TRAFFIC_TYPE)}")
    calls = join_endpoints(traffic_edges, flagged_nodes, "is_service").where(
        "source.is_service AND target.is_service"
    )
    return aggregate(
        calls,
        ["source_id", "target_id"],
        edge_count="count(*)",
        error_rate="max(error_rate)",
    )


def diff_snapshot_edges(graphs: DataFrame) -> DataFrame:
    """Return the edges ``added`` or ``removed`` between consecutive snapshots of each project."""
    lagged = with_previous(
        graphs.select("project", *SNAPSHOT_ORDER), ["project"], SNAPSHOT_ORDER
    )
    # Explode each pair of consecutive snapshots into one row per snapshot id, so that the edges are joined only once.
    snapshot_pairs = lagged.where("previous IS NOT NULL").selectExpr(
        "project",
        "snapshot_id AS later_id",
        "previous.snapshot_id AS previous_snapshot_id",
        "explode(array(snapshot_id, previous.snapshot_id)) AS snapshot_id",
    )
    edge_key = ["source_id", "target_id", "edge_type"]
    edge_presence = aggregate(
        _explode_elements(graphs, "edges").join(
            snapshot_pairs, ["project", "snapshot_id"]
        ),
        ["project", "later_id", "previous_snapshot_id", *edge_key],
        in_later="any(snapshot_id = later_id)",
        in_earlier="any(snapshot_id <> later_id)",
    )
    return edge_presence.where("in_later <> in_earlier").selectExpr(
        "project",
        "later_id AS snapshot_id",
        "previous_snapshot_id",
        *edge_key,
        "IF(in_later, 'added', 'removed') AS change",
    )
