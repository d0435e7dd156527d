"""Metric expressions over confusion counts of hard 0/1 predictions.

With 0/1 labels y and predictions p every metric of the workflow is a
function of the four counts, so metrics are one partial aggregation (the
counts) followed by these scalar expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def confusion_sums(y: str = "label", p: str = "prediction") -> list[Column]:
    """Aggregates tp, fp, tn, fn for 0/1 columns ``y`` and ``p``."""
    yc, pc = F.col(y), F.col(p)
    return [
        F.count_if((pc == 1) & (yc == 1)).alias("tp"),
        F.count_if((pc == 1) & (yc == 0)).alias("fp"),
        F.count_if((pc == 0) & (yc == 0)).alias("tn"),
        F.count_if((pc == 0) & (yc == 1)).alias("fn"),
    ]


def metric_columns(tp="tp", fp="fp", tn="tn", fn="fn") -> dict[str, Column]:
    """rows, acc, roc, mse, mae, r2 from the four counts.

    roc of hard labels is balanced accuracy (TPR + TNR) / 2, null when a class
    is absent; mse = mae = share of wrong labels; r2 = 1 - SSE / SST with
    SST = P * N / rows for 0/1 labels, null when all labels are equal.
    """
    tp, fp, tn, fn = (F.col(c).cast("double") for c in (tp, fp, tn, fn))
    rows = tp + fp + tn + fn
    pos, neg = tp + fn, tn + fp
    wrong = fp + fn
    return {
        "rows": rows.cast("long"),
        "acc": F.try_divide(tp + tn, rows),
        "roc": F.when((pos > 0) & (neg > 0), (tp / pos + tn / neg) / 2),
        "mse": F.try_divide(wrong, rows),
        "mae": F.try_divide(wrong, rows),
        "r2": F.when((pos > 0) & (neg > 0), 1 - wrong * rows / (pos * neg)),
    }


def sigmoid(margin) -> Column:
    """1 / (1 + exp(-margin)): the default probability behind a margin."""
    m = F.col(margin) if isinstance(margin, str) else margin
    return 1 / (1 + F.exp(-m))
