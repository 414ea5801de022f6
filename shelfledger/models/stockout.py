"""Predict which in-stock keys will run out of stock within a week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.functions.times import DAY, floor_div, micros_between, utc_midnight
from shelfledger.models.holdout import get_holdout_start, score_risk
from shelfledger.operators.event_log import EventLog
from shelfledger.session import checkpoint_dataframe
from shelfledger.sources.tables import INVENTORY_EVENTS

# Exponential decay factor for a key's averages: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.7

FEATURES = {
    "stock": "ln(on_hand)",
    "last_unit": "on_hand = 1",
    "outflow": "log1p(units_out)",
    "outflow_share": "units_out / (units_out + on_hand)",
    "net_outflow_share": "(units_out - units_in) / (units_out + units_in + on_hand)",
    "withdrawal_rate": "ln(withdrawals + 0.1)",
    "delivery_rate": "ln(deliveries + 0.1)",
    "past_stockouts": "empty_weeks",
    "recent_low": "log1p(lowest)",
}


def predict_stockouts(
    spark: SparkSession, events_path: str, model_path: str, training_weeks: int = 5
) -> DataFrame:
    """Return the stockout risk and actual outcome in the log's last week for each key in stock at its start.

    The model is trained on equivalent examples from the start of each of the preceding ``training_weeks``.
    """
    raw_events = INVENTORY_EVENTS.read(spark, events_path)
    examples = checkpoint_dataframe(
        build_stockout_examples(
            EventLog(raw_events).ledger(), get_holdout_start(raw_events), training_weeks
        )
    )
    scored_df = score_risk(
        examples.filter("origin < 0"),
        examples.filter("origin = 0"),
        FEATURES,
        "ran_out",
        model_path,
    )
    return scored_df.selectExpr(
        "record_key", "on_hand AS on_hand_at_cutoff", "ran_out", "risk"
    )


def build_stockout_examples(
    ledger: DataFrame, cutoff: date, training_weeks: int
) -> DataFrame:
    """Build point-in-time features and a ``ran_out`` label for each key in stock at each forecast ``origin``.

    Weeks and origins are week offsets from ``cutoff``, so origins range from ``-training_weeks`` to 0.
    """
    week_offset = floor_div(micros_between(utc_midnight(cutoff), "posted_ts"), 7 * DAY)
    weekly_aggs = {
        "units_out": "sum(greatest(-d_on_hand, 0))",
        "units_in": "sum(greatest(d_on_hand, 0))",
        "withdrawals": "count_if(d_on_hand < 0)",
        "deliveries": "count_if(d_on_hand > 0)",
        "empty_weeks": "IF(min(on_hand) = 0, 1, 0)",
    }
    weekly_stats = (
        with_columns(ledger, week=week_offset)
        .groupBy("record_key", "week")
        .agg(
            *aliased_columns(
                closing="max_by(on_hand, seq)", lowest="min(on_hand)", **weekly_aggs
            )
        )
    )

    def weighted_mean_expr(column: str) -> str:
        weighted_sum = f"sum({column} * pow({_WEEKLY_DECAY}, origin - 1 - week)) FILTER (WHERE week < origin)"
        return f"try_divide({weighted_sum} * {1 - _WEEKLY_DECAY}, 1 - pow({_WEEKLY_DECAY}, origin - min(week)))"

    stats_with_origin = with_columns(
        weekly_stats, origin=f"explode(sequence(greatest(week, {-training_weeks}), 0))"
    )
    examples = stats_with_origin.groupBy("record_key", "origin").agg(
        *aliased_columns(
            on_hand="max_by(closing, week) FILTER (WHERE week < origin)",
            lowest="max_by(lowest, week) FILTER (WHERE week < origin)",
            **{column: weighted_mean_expr(column) for column in weekly_aggs},
            ran_out="bool_or(week = origin AND lowest = 0)",
        )
    )
    return examples.filter("on_hand > 0")
