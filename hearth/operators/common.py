"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order of the four classifiers: champion selection visits them in this order
# and leaderboard ties go to the earlier one.
CLASSIFIER_ORDER = (
    "DecisionTreeClassifier",
    "LogisticRegression",
    "RandomForestClassifier",
    "SVMClassifier",
)


def classifier_rank(name_col) -> "F.Column":
    """Position of a classifier name in :data:`CLASSIFIER_ORDER` (unknown names last)."""
    expr = F.lit(len(CLASSIFIER_ORDER))
    for i, name in reversed(list(enumerate(CLASSIFIER_ORDER))):
        expr = F.when(name_col == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def spread(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deal rows over all shuffle partitions by ``keys``.

    Adaptive execution puts rows together into one task by their compressed
    bytes. That is too many where few rows take long to work on, or where maps and
    arrays need many times their compressed size in memory, and then spill.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
