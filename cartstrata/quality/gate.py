"""Quality gate that the customer mart must pass before it is published."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from cartstrata.dataset import Dataset
from cartstrata.functions.aggregates import total
from cartstrata.plans.mart import published_mart
from cartstrata.schema import MART_TYPES, PERSON_ID
from cartstrata.sources.scratch import create_small_dataframe

log = logging.getLogger(__name__)

NON_BLOCKING_CHECKS = frozenset({"recency_not_negative"})

# Row-level checks, mapped to the SQL condition that identifies a violation.
ROW_VIOLATION_CONDITIONS = {
    "key_not_null": f"{PERSON_ID} IS NULL",
    "date_order": "data_primeira_compra > data_ultima_compra",
    "recency_not_negative": "dias_desde_ultima_compra < 0",
}


class CheckResult(NamedTuple):
    check_name: str
    violations: int
    passed: bool
    blocking: bool


class QualityError(RuntimeError):
    """Raised when a blocking check fails. ``findings`` holds the result of every check."""

    def __init__(self, findings: Sequence[CheckResult]):
        failed = [
            f"{f.check_name} ({f.violations})"
            for f in findings
            if _is_blocking_failure(f)
        ]
        super().__init__(f"The mart fails blocking checks: {', '.join(failed)}")
        self.findings = list(findings)


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    return [name for name in required if name not in df.columns]


def add_missing_columns(mart: DataFrame) -> DataFrame:
    """Add missing mart columns as typed nulls so that the other checks can still run."""
    missing = find_missing_columns(mart, MART_TYPES)
    return mart.withColumns(
        {name: lit(None).cast(MART_TYPES[name]) for name in missing}
    )


def count_violations(mart: DataFrame) -> DataFrame:
    """Return one row with the violation count of each check, computed in a single pass."""
    violation_counts = [
        count_if(expr(condition)).alias(name)
        for name, condition in ROW_VIOLATION_CONDITIONS.items()
    ]
    per_key = (
        add_missing_columns(mart)
        .groupBy(PERSON_ID)
        .agg(count("*").alias("copies"), *violation_counts)
    )
    return per_key.agg(
        lit(len(find_missing_columns(mart, MART_TYPES)))
        .cast("bigint")
        .alias("required_columns"),
        total("key_not_null").alias("key_not_null"),
        total(col("copies") - 1).alias("key_unique"),
        total("date_order").alias("date_order"),
        total("recency_not_negative").alias("recency_not_negative"),
    )


def enforce_quality_checks(mart: DataFrame) -> list[CheckResult]:
    """Run all checks; raise :class:`QualityError` if a blocking one has violations."""
    findings = [
        CheckResult(name, violations, violations == 0, name not in NON_BLOCKING_CHECKS)
        for name, violations in count_violations(mart).first().asDict().items()
    ]
    for finding in findings:
        if not finding.passed:
            log.warning(
                "Check %s has %d violations", finding.check_name, finding.violations
            )
    if any(map(_is_blocking_failure, findings)):
        raise QualityError(findings)
    return findings


def mart_quality_gate(spark: SparkSession, location: str) -> DataFrame:
    """Validate the mart's columns, key and dates; raise if a blocking check fails."""
    findings = enforce_quality_checks(published_mart(Dataset(spark, location)))
    ddl = "check_name string, violations bigint, passed boolean, blocking boolean"
    return create_small_dataframe(spark, findings, ddl)


def _is_blocking_failure(finding: CheckResult) -> bool:
    return finding.blocking and not finding.passed
