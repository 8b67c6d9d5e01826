"""Fixed threshold rules used as transparent baseline classifiers of readings.

A rule fires on a reading when its condition holds; a NULL or NaN input
never fires. The rules give reproducible predictions against which the
evaluation operators can be checked without fitting a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import encode_label_set

# Thresholds of the baseline rules: undervoltage on phase 1, overcurrent on phase 2,
# and a voltage unbalance between phases 1 and 2 (all on normalised channels).
U1_SAG_BELOW = 0.95
I2_OVER_ABOVE = 1.2
U1_U2_UNBALANCE_ABOVE = 0.1


def _defined(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def u1_sag(u1: str = "u1_norm", below: float = U1_SAG_BELOW) -> Column:
    c = F.col(u1)
    return _defined(c) & (c < below)


def i2_over(i2: str = "i2_norm", above: float = I2_OVER_ABOVE) -> Column:
    c = F.col(i2)
    return _defined(c) & (c > above)


def u_unbalance(u1: str = "u1_norm", u2: str = "u2_norm", above: float = U1_U2_UNBALANCE_ABOVE) -> Column:
    a, b = F.col(u1), F.col(u2)
    return _defined(a, b) & (F.abs(a - b) > above)


BINARY_RULES = {
    "u1_sag": lambda: u1_sag(),
    "i2_over": lambda: i2_over(),
    "either": lambda: u1_sag() | i2_over(),
}


def fires(rule: Column) -> Column:
    """1.0 when the rule fires, else 0.0 (a NULL condition does not fire)."""
    return F.when(F.coalesce(rule, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def binary_rule_predictions(
    labelled: DataFrame, rules: list[str] | None = None, label_col: str = "target_binary"
) -> DataFrame:
    """``model, label, prediction`` for every reading under every rule.

    Each reading appears once per rule; the label is the binary target as a double.
    """
    rules = rules or list(BINARY_RULES)
    preds = F.array(
        *[F.struct(F.lit(name).alias("model"), fires(BINARY_RULES[name]()).alias("prediction")) for name in rules]
    )
    return labelled.select(F.col(label_col).cast("double").alias("label"), F.explode(preds).alias("_p")).select(
        "_p.model", "label", "_p.prediction"
    )


def multiclass_rule_prediction() -> Column:
    """Fault codes predicted from the fired rules: 1 sag, 2 overcurrent, 10 unbalance; ``'0'`` if none."""
    codes = F.array(
        F.when(fires(u1_sag()) == 1.0, F.lit(1)),
        F.when(fires(i2_over()) == 1.0, F.lit(2)),
        F.when(fires(u_unbalance()) == 1.0, F.lit(10)),
    )
    return encode_label_set(F.array_compact(codes))
