"""From a score to a decision and its outcome against the label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prediction report flags at 0.30; metrics use 0.5 (see evaluation).
REPORT_THRESHOLD = 0.30


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decide(score, threshold: float = REPORT_THRESHOLD) -> Column:
    """'FRAUD' when the unrounded score is at or above the threshold."""
    return F.when(_as_column(score) >= F.lit(threshold), "FRAUD").otherwise("LEGIT")


def outcome(decision, label) -> Column:
    """'ok' when the decision agrees with the label, else 'ERRO'."""
    hit = (_as_column(decision) == "FRAUD") == (_as_column(label) == 1)
    return F.when(hit, "ok").otherwise("ERRO")
