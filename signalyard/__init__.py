"""Signalyard: load cloud logs, metrics, incidents and service graphs into Spark tables, and export them."""

import sys

from pyspark import cloudpickle

from signalyard.operators.alerts import normalize_alerts, normalize_policies
from signalyard.operators.logs import normalize_logs
from signalyard.operators.metrics import normalize_metrics
from signalyard.sinks.export import Export, ExportError, send_logs, send_metrics
from signalyard.sinks.folder_transport import FolderTransport
from signalyard.sources.catalog import attach, detach
from signalyard.sources.connection import Connection, application_default_token
from signalyard.sources.files import Archive
from signalyard.sources.live_functions import register_live_sql
from signalyard.sources.polling import LiveLogs, LogSync
from signalyard.sources.scan_runner import failed_scans
from signalyard.sources.transports import IndexedAnswers, RecordingTransport
from signalyard.storage import StoredTable

__all__ = [
    "Archive",
    "Connection",
    "Export",
    "ExportError",
    "FolderTransport",
    "IndexedAnswers",
    "LiveLogs",
    "LogSync",
    "RecordingTransport",
    "StoredTable",
    "application_default_token",
    "attach",
    "detach",
    "failed_scans",
    "normalize_alerts",
    "normalize_logs",
    "normalize_metrics",
    "normalize_policies",
    "register_live_sql",
    "send_logs",
    "send_metrics",
]

# Pickle the small amount of task-side Python by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
