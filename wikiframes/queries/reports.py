"""Job metrics reporting."""

import json
import sys
from collections.abc import Mapping


def report_metrics(report_name: str, metrics: Mapping[str, float | None]) -> None:
    """Write metrics to stderr as one JSON line, readable by both people and log collectors."""
    print(json.dumps({"report": report_name, **metrics}), file=sys.stderr)
