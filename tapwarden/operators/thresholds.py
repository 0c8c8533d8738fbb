"""Decision threshold selection for model alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapwarden.operators.order_statistics import Rank, compute_order_statistics
from tapwarden.schema import BENIGN_CLASS

FALSE_ALARM_BUDGETS = (1, 10, 50)


def alert_thresholds(
    scores: DataFrame, budgets: Sequence[int] = FALSE_ALARM_BUDGETS
) -> DataFrame:
    """Compute a ``threshold`` and its metrics for each model and false alarm budget (per mille).

    A flow raises an alert if its benign probability is below the threshold, which is the highest
    value that keeps validation false alarms within the budget. Unlabelled flows are excluded.
    """

    def make_threshold_rank(budget: int) -> Rank:
        return lambda count: F.call_function("div", count * budget, F.lit(1000)) + 1

    flows = scores.where(F.col("label_idx").isNotNull()).select(
        "model_name",
        "split",
        (F.col("label_idx") == BENIGN_CLASS).alias("is_benign"),
        F.get("probabilities", BENIGN_CLASS).alias("benign_probability"),
    )
    is_test = F.col("split") == "test"
    is_benign = F.col("is_benign")
    is_val_benign = (F.col("split") == "val") & is_benign
    ranks = {f"at_{budget}": make_threshold_rank(budget) for budget in budgets}
    thresholds = compute_order_statistics(
        flows.where(is_val_benign), F.array("benign_probability"), ranks, ["model_name"]
    )
    budget_thresholds = [
        F.struct(
            F.lit(budget).alias("budget_per_mille"), F.get(name, 0).alias("threshold")
        )
        for budget, name in zip(budgets, ranks)
    ]
    is_alert = F.col("benign_probability") < F.col("threshold")
    conditions = {
        "val_benign": is_val_benign,
        "val_false_alarms": is_val_benign & is_alert,
        "test_benign": is_test & is_benign,
        "test_attacks": is_test & ~is_benign,
        "test_false_alarms": is_test & is_benign & is_alert,
        "test_detected": is_test & ~is_benign & is_alert,
    }
    return (
        thresholds.attach(flows, ["model_name"], "inner")
        .select(*flows.columns, F.inline(F.array(*budget_thresholds)))
        .groupBy("model_name", "budget_per_mille", "threshold")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "false_alarm_rate", F.try_divide("test_false_alarms", "test_benign")
        )
        .withColumn("detection_rate", F.try_divide("test_detected", "test_attacks"))
    )
