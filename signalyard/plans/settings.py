"""Fleet-specific settings shared by the built-in jobs."""

from signalyard.instants import parse_instant
from signalyard.operators.service_health import NodeNaming

# Jobs use a fixed as-of time so that reruns are reproducible. Models are trained on data before the last day.
NOW = parse_instant("2024-01-31T00:00:00Z")
LAST_DAY_START = parse_instant("2024-01-30T00:00:00Z")

MAIN_PROJECT = "harbor-prod"
EXPORT_PROJECT = "central-sink"

FLEET_METRICS = 'metric.type = starts_with("metrics.example/")'
CPU_METRIC = "metrics.example/cpu/utilization"
DISK_METRIC = "metrics.example/disk/used_ratio"
REQUEST_METRIC = "metrics.example/http/request_count"
SENT_BYTES_METRIC = "metrics.example/net/sent_bytes"

NODE_NAMING = NodeNaming("//fleet.example")
