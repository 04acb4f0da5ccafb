"""Write-audit-publish: a model is published only when its audits find nothing.

The model is written once to a fresh version folder that readers do not see.
Each audit is a function from the staged rows to the offending rows (it may
also look at other relations). Checks of single source rows are counted while
the version is written, so the source is read once and a live one cannot change
in between. Only when every count is zero is the table repointed to the new
folder. Otherwise the previous version stays published.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyho.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

Audit = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AuditOutcome:
    """Result of a gated publish: the staged rows, each audit's count, and whether it was published."""

    staged: DataFrame
    violations: dict[str, int]
    published: bool


def count_failures(source: DataFrame, checks: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """``source``, and the number of its rows that meet each failure condition once it has been read."""
    seen = Observation()
    return source.observe(seen, *[F.count_if(failed).alias(name) for name, failed in checks.items()]), seen


def publish_audited(wh: Warehouse, df: DataFrame, name: str, audits: Mapping[str, Audit], *,
                    source_checks: Observation | None = None, comment: str | None = None,
                    report_table: str | None = None) -> AuditOutcome:
    """Stage ``df`` as a new version of ``name``, run ``audits``, publish only if all pass.

    ``source_checks``, from :func:`count_failures`, are audits of the source that ``df`` is made from.

    Audit counts are stored in ``report_table`` (default ``<name>_audit_results``)
    with ``audit, violations, status``; failures are logged.
    """
    spark = df.sparkSession
    location = wh.stage(df, name)
    staged = spark.read.parquet(location)
    counts = reduce(DataFrame.unionByName, [
        audit(staged).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(audit_name).alias("audit"), "violations")
        for audit_name, audit in audits.items()])
    violations = {**(source_checks.get if source_checks else {}), **{r.audit: r.violations for r in counts.collect()}}
    report = spark.createDataFrame(
        [(a, v, "fail" if v else "pass") for a, v in violations.items()],
        "audit string, violations bigint, status string")
    wh.replace_table(report, report_table or f"{name}_audit_results")
    failed = {a: v for a, v in violations.items() if v}
    for audit_name, count in failed.items():
        log.warning("audit %s failed for %d rows; %s keeps its previous version", audit_name, count, name)
    if not failed:
        wh.publish(name, location, staged.schema, comment=comment)
    return AuditOutcome(staged, violations, not failed)
