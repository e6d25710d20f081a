"""Flatten raw incidents and alerting policies into tables, and deduplicate polled records to their latest state.

The service uses camelCase field names, while its documentation uses snake_case. The first variant present is used.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from signalyard import schemas
from signalyard.functions import text
from signalyard.functions.json import OBJECT, VALUE, Json, Shape, values
from signalyard.functions.sql import bind, coalesce
from signalyard.functions.time import parse_nanos, to_timestamp
from signalyard.operators.ordered import last_per_key
from signalyard.operators.records import RECORD, RecordFormat, resource_key

# Treat a null state as open so that no open incident is missed.
IS_OPEN = f"(state IS NULL OR {text.lower('state')} = 'open')"

# Sort order for the polled records of an incident or policy; the last record is the current one.
POLL_ORDER = ("polled_at", "record_id")


def _name_variants(name: str) -> list[str]:
    return list(
        dict.fromkeys(
            [name, re.sub("[A-Z]", lambda match: "_" + match[0].lower(), name)]
        )
    )


def _with_name_variants(shape: Shape) -> Shape:
    if not isinstance(shape, dict):
        return shape
    return {
        variant: _with_name_variants(child)
        for name, child in shape.items()
        for variant in _name_variants(name)
    }


def _coalesce_variants(parent: Json, name: str, extract: Callable[[Json], str]) -> str:
    return coalesce(*(extract(parent[variant]) for variant in _name_variants(name)))


def _get_string(parent: Json, name: str) -> str:
    return _coalesce_variants(parent, name, lambda field: field.string)


def _get_object(parent: Json, name: str) -> Json:
    return Json(
        _coalesce_variants(
            parent, name, lambda field: f"IF({field.is_object}, {field.sql}, NULL)"
        )
    )


def _get_mutate_time(name: str) -> str:
    return _get_string(
        Json(_coalesce_variants(RECORD, name, lambda field: field.sql)), "mutateTime"
    )


def _parse_timestamp(column: str) -> str:
    return bind(parse_nanos(column), "_nanos", to_timestamp("_nanos"))


_POLICY = RECORD["policy"]

INCIDENT_FORMAT = RecordFormat(
    shape=_with_name_variants(
        {
            **values("name", "state", "summaryText", "openTime", "closeTime"),
            "policy": values("name", "displayName", "severity", "userLabels"),
            "resource": values("type", "labels"),
            "metadata": values("systemLabels", "userLabels"),
            "metric": values("type", "labels"),
            "log": values("extractedLabels"),
        }
    ),
    steps={
        "_open_time": _get_string(RECORD, "openTime"),
        "_close_time": _get_string(RECORD, "closeTime"),
        "_policy_labels": _get_object(_POLICY, "userLabels").sql,
        "_system_labels": _get_object(RECORD["metadata"], "systemLabels").sql,
        "_user_labels": _get_object(RECORD["metadata"], "userLabels").sql,
        "_extracted_labels": _get_object(RECORD["log"], "extractedLabels").sql,
    },
    fields={
        "incident_id": f"substring_index({RECORD['name'].string}, '/', -1)",
        "policy_id": _POLICY["name"].string,
        "policy_name": _get_string(_POLICY, "displayName"),
        "state": RECORD["state"].string,
        "summary": _get_string(RECORD, "summaryText"),
        "resource_type": RECORD["resource"]["type"].string,
        "resource_labels": RECORD["resource"]["labels"].object_json,
        "opened_at": _parse_timestamp("_open_time"),
        "closed_at": _parse_timestamp("_close_time"),
        "alert_name": RECORD["name"].string,
        "policy_severity": _POLICY["severity"].string,
        "policy_user_labels": Json("_policy_labels").object_json,
        "resource_system_labels": Json("_system_labels").object_json,
        "resource_user_labels": Json("_user_labels").object_json,
        "metric_type": RECORD["metric"]["type"].string,
        "metric_labels": RECORD["metric"]["labels"].object_json,
        "log_extracted_labels": Json("_extracted_labels").object_json,
        "resource_key": resource_key(
            RECORD["resource"]["type"].string,
            RECORD["resource"]["labels"].parsed(OBJECT).label_text,
        ),
        "service_name": Json("_user_labels").parsed(OBJECT)["service"].string,
    },
    verbatim=[name for name in schemas.INCIDENTS if name.endswith("_labels")],
)

POLICY_FORMAT = RecordFormat(
    shape=_with_name_variants(
        {
            **values(
                "name", "displayName", "enabled", "severity", "combiner", "userLabels"
            ),
            "conditions": [VALUE],
            "notificationChannels": [VALUE],
            "documentation": values("content"),
            "creationRecord": values("mutateTime"),
            "mutationRecord": values("mutateTime"),
        }
    ),
    steps={
        "_creation_time": _get_mutate_time("creationRecord"),
        "_mutation_time": _get_mutate_time("mutationRecord"),
        "_channels": _coalesce_variants(
            RECORD, "notificationChannels", lambda field: field.sql
        ),
        "_user_labels": _get_object(RECORD, "userLabels").sql,
    },
    fields={
        "policy_id": RECORD["name"].string,
        "display_name": _get_string(RECORD, "displayName"),
        "enabled": RECORD["enabled"].boolean,
        "severity": RECORD["severity"].string,
        "combiner": RECORD["combiner"].string,
        "condition_count": f"array_size({RECORD['conditions'].sql})",
        "notification_channels": f"array_compact(transform(_channels, _c -> {Json('_c').string}))",
        "user_labels": Json("_user_labels").object_json,
        "documentation": RECORD["documentation"]["content"].string,
        "created_at": _parse_timestamp("_creation_time"),
        "updated_at": _parse_timestamp("_mutation_time"),
    },
    verbatim=["user_labels"],
)


def normalize_alerts(raw: DataFrame, column: str = "alert") -> DataFrame:
    """Replace the JSON ``column`` with the 17 incident columns, dropping malformed rows."""
    return INCIDENT_FORMAT.table(raw, column, schemas.INCIDENTS)


def normalize_policies(raw: DataFrame, column: str = "policy") -> DataFrame:
    """Replace the JSON ``column`` with the 11 policy columns. Missing fields are null; false, 0 and [] are preserved."""
    return POLICY_FORMAT.table(raw, column, schemas.POLICIES)


def open_incidents(incidents: DataFrame) -> DataFrame:
    return incidents.where(IS_OPEN)


def get_latest_incidents(raw: DataFrame, *fields: str) -> DataFrame:
    """Return the latest record per non-empty ``alert_name``, with that key and ``fields`` (default: all 17).

    In addition to the incident columns, ``fields`` may include ``resource_key`` and ``service_name``.
    """
    records = INCIDENT_FORMAT.table(
        raw, "alert", dict.fromkeys([*(fields or schemas.INCIDENTS), "alert_name"])
    )
    return last_per_key(records.where("alert_name <> ''"), ["alert_name"], POLL_ORDER)


def get_latest_policies(raw: DataFrame, *fields: str) -> DataFrame:
    """Return the latest record per non-empty ``policy_id``, with that key and ``fields`` (default: all 11)."""
    records = POLICY_FORMAT.table(
        raw, "policy", dict.fromkeys(["policy_id", *(fields or schemas.POLICIES)])
    )
    return last_per_key(records.where("policy_id <> ''"), ["policy_id"], POLL_ORDER)
