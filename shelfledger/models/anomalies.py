"""Anomaly detection for manual adjustments that are unusually large for their SKU, location, user and reason."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.models.registry import get_latest_model, save_model
from shelfledger.operators import running
from shelfledger.operators.adjustments import REASON_GROUP
from shelfledger.operators.dedup import deduplicate_events
from shelfledger.operators.running import OrderedGroups
from shelfledger.operators.skew import skew_aware_left_join
from shelfledger.operators.validation import filter_valid_events
from shelfledger.session import checkpoint_dataframe
from shelfledger.sources.tables import INVENTORY_EVENTS

# The kinds of peer group that an adjustment is compared against, mapped to their grouping expressions.
PEER_GROUPS = {
    "sku": "sku",
    "location": "location_id",
    "user": "user_id",
    "reason": REASON_GROUP,
}

_PEER_KEY = ["peer_kind", "peer_value", "is_loss"]
_OUTPUT_COLUMNS = [
    "record_key",
    "sku",
    "location_id",
    "user_id",
    "reason",
    "quantity_delta",
    "event_ts",
]
# Each peer group's baseline is smoothed toward the global prior, which is weighted as this many adjustments.
_PRIOR_ADJUSTMENTS = 5
# Floor on the standard deviation of log sizes, so that two units are not flagged where one is typical.
_MIN_SPREAD = 0.3


def rank_unusual_adjustments(
    spark: SparkSession, events_path: str, model_path: str, min_score: float = 2.5
) -> DataFrame:
    """Return adjustments with a ``score`` of at least ``min_score``, with a 1-based ``review_rank``.

    Sizes are compared on a log scale, separately for losses and gains. ``<peer>_score`` is the
    adjustment's z-score within that peer group, and ``score`` is the mean of the four. The saved
    model holds the baseline statistics of every peer group.
    """
    adjustments_df = deduplicate_events(
        filter_valid_events(INVENTORY_EVENTS.read(spark, events_path)),
        _OUTPUT_COLUMNS,
        ["ADJUSTMENT"],
    )
    features_df = checkpoint_dataframe(
        with_columns(
            adjustments_df,
            size="log1p(abs(quantity_delta))",
            is_loss="quantity_delta < 0",
        )
    )
    prior = features_df.agg(
        *aliased_columns(
            mean="coalesce(avg(size), 0)", square="coalesce(avg(size * size), 0)"
        )
    ).first()

    stack_args = ", ".join(
        f"'{kind}', coalesce({expr}, '')" for kind, expr in PEER_GROUPS.items()
    )
    members_df = features_df.selectExpr(
        "seq",
        "size",
        "is_loss",
        f"stack({len(PEER_GROUPS)}, {stack_args}) AS (peer_kind, peer_value)",
    )
    baselines_df = members_df.groupBy(*_PEER_KEY).agg(
        *aliased_columns(
            peers="count(*)", sizes="sum(size)", squares="sum(size * size)"
        )
    )
    save_model(spark, model_path, baselines_df.write.parquet, prior.asDict())

    joined_df = skew_aware_left_join(
        members_df,
        spark.read.parquet(get_latest_model(spark, model_path).path),
        _PEER_KEY,
        row_id="seq",
    )
    grouped_scores = with_columns(
        joined_df, deviation=_leave_one_out_deviation(prior.mean, prior.square)
    ).groupBy("seq")
    score_exprs = {
        f"{kind}_score": f"round(max(IF(peer_kind = '{kind}', deviation, NULL)), 3)"
        for kind in PEER_GROUPS
    }
    anomalies_df = grouped_scores.agg(
        *aliased_columns(**score_exprs, score="round(avg(deviation), 3)")
    ).filter(f"score >= {min_score}D")
    return _rank_by_score(
        checkpoint_dataframe(
            features_df.select("seq", "event_id", *_OUTPUT_COLUMNS).join(
                anomalies_df, "seq"
            )
        )
    )


def _leave_one_out_deviation(prior_mean: float, prior_mean_square: float) -> str:
    """Return SQL for a row's z-score against the rest of its group, so that an outlier cannot skew its own baseline."""
    weight = f"(peers - 1 + {_PRIOR_ADJUSTMENTS})"
    mean = f"((sizes - size + {_PRIOR_ADJUSTMENTS * prior_mean}D) / {weight})"
    mean_square = f"((squares - size * size + {_PRIOR_ADJUSTMENTS * prior_mean_square}D) / {weight})"
    return f"(size - {mean}) / sqrt(greatest({mean_square} - {mean} * {mean}, {_MIN_SPREAD**2}D))"


def _rank_by_score(anomalies_df: DataFrame) -> DataFrame:
    """Rank rows by descending score. All rows form a single group, which is split into slices if it is large."""
    queue_df = with_columns(
        anomalies_df, queue="'review'", priority="-CAST(round(score * 1000) AS BIGINT)"
    )
    ranked_df = OrderedGroups(queue_df, ["queue"], ["priority", "seq"]).running(
        queue_df, review_rank=running.total("1L")
    )
    return ranked_df.select("review_rank", *anomalies_df.columns)
