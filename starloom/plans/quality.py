"""Named data-quality queries over a folder of source extracts."""

from __future__ import annotations

from starloom.operators import quality
from starloom.plans.warehouse import Warehouse


def dq_suite(spark, source_dir, rules=None):
    """The default rules (or ``rules``) evaluated on the raw tables."""
    wh = Warehouse(spark, source_dir)
    return quality.run_rules(spark, wh.flagged, rules)


def dq_summary(spark, source_dir, rules=None):
    return quality.summarize(dq_suite(spark, source_dir, rules))


def threshold_alerts(spark, source_dir):
    wh = Warehouse(spark, source_dir)
    return quality.threshold_alerts(wh.validation_report, wh.lines)
