"""The nine window features of a (user, item) pair.

``c1..c4`` are a pair's counts of views, favourites, carts and purchases over
a window of days, ``n`` their sum.  The weights are part of the model's
definition and are kept exactly:

* t1 = c1, t2 = 2*c2, t3 = 2*c3, t4 = c4           (weighted counts)
* t5 = c1 + 2*c2 + 3*c3 - c4                        (intent score, may be < 0)
* t6..t9 = (ck + 1) / (n + 1) for k = 1..4           (smoothed shares)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_COLUMNS = ["type_1", "type_2", "type_3", "type_4"]
FEATURE_COLUMNS = [f"t{i}" for i in range(1, 10)]


def intent_score(c1="type_1", c2="type_2", c3="type_3", c4="type_4") -> Column:
    """c1 + 2*c2 + 3*c3 - c4 as a double."""
    c1, c2, c3, c4 = (F.col(c) if isinstance(c, str) else c for c in (c1, c2, c3, c4))
    return (c1 + F.lit(2) * c2 + F.lit(3) * c3 - c4).cast("double")


def feature_columns(counts=COUNT_COLUMNS) -> list[Column]:
    """The nine feature expressions t1..t9 over four count columns."""
    c1, c2, c3, c4 = (F.col(c) for c in counts)
    n1 = (c1 + c2 + c3 + c4 + F.lit(1)).cast("double")
    exprs = [
        c1.cast("double"),
        (F.lit(2) * c2).cast("double"),
        (F.lit(2) * c3).cast("double"),
        c4.cast("double"),
        intent_score(c1, c2, c3, c4),
        (c1 + F.lit(1)).cast("double") / n1,
        (c2 + F.lit(1)).cast("double") / n1,
        (c3 + F.lit(1)).cast("double") / n1,
        (c4 + F.lit(1)).cast("double") / n1,
    ]
    return [e.alias(name) for e, name in zip(exprs, FEATURE_COLUMNS)]


def rule_prediction(threshold: float = 3.0) -> Column:
    """Model-free baseline: predict a buyer when the intent score reaches a threshold."""
    return F.when(intent_score() >= F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
