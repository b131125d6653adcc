"""Summary metrics that a job reports alongside its output tables."""

import json
import logging

from ratewright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_report(store: Warehouse, name: str, metrics: dict) -> None:
    """Log the metrics and save them to ``reports/<name>`` in the warehouse."""
    log.info("%s: %s", name, json.dumps(metrics))
    store.document(f"reports/{name}").write(metrics)
