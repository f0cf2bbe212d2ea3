"""Row predicates and labels shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import COMPLETED


def is_completed(status: str = "status") -> Column:
    """Status exactly 'completed': case and spaces matter, NULL is not completed."""
    return F.col(status) == F.lit(COMPLETED)


def segment_label(r: str, f: str, m: str) -> Column:
    """Segment of each row from its recency, frequency and monetary quintiles; the first match wins."""
    recent, lapsed = F.col(r) >= 4, F.col(r) <= 2
    frequent, rare = F.col(f) >= 4, F.col(f) <= 2
    return (
        F.when(recent & frequent & (F.col(m) >= 4), "Champions")
        .when(recent & ~rare, "Loyal Customers")
        .when(recent, "New / Promising")
        .when(lapsed & frequent, "At Risk (High Value)")
        .when(lapsed & rare, "Lost / Churned")
        .otherwise("Needs Attention")
    )
