"""Predict which reservations will be released instead of shipped."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.functions.times import DAY, utc_midnight
from shelfledger.models.holdout import get_holdout_start, score_risk
from shelfledger.operators.reservations import RESERVATION_KEY
from shelfledger.operators.skew import skew_aware_left_join
from shelfledger.operators.validation import is_correlated_event, filter_valid_events
from shelfledger.session import checkpoint_dataframe
from shelfledger.sources.tables import INVENTORY_EVENTS

# Each SKU's release rate is smoothed towards the overall rate, with a prior weight of this many reservations.
_PRIOR_RESERVATIONS = 10
_TIME_OF_DAY_RADIANS = f"(2 * pi() * pmod(unix_micros(ingest_ts), {DAY}) / {DAY})"

FEATURES = {
    "sku_odds": "ln(sku_rate / (1 - sku_rate))",
    "size": "log1p(units)",
    "is_guest": "user_id IS NULL",
    **{
        f"{trig_fn}_{harmonic}": f"{trig_fn}({harmonic} * {_TIME_OF_DAY_RADIANS})"
        for harmonic in (1, 2, 3)
        for trig_fn in ("sin", "cos")
    },
}


def predict_releases(
    spark: SparkSession, events_path: str, model_path: str
) -> DataFrame:
    """Return the release risk and actual outcome for each reservation in the log's last week.

    The model is trained on reservations that had at least one day to be released before that week.
    """
    raw_events = INVENTORY_EVENTS.read(spark, events_path)
    cutoff = get_holdout_start(raw_events)
    reservations = checkpoint_dataframe(
        label_reservations(filter_valid_events(raw_events), cutoff)
    )
    is_settled = f"ingest_ts < {utc_midnight(cutoff - timedelta(days=1))}"
    examples = checkpoint_dataframe(
        _with_sku_release_rates(with_columns(reservations, is_settled=is_settled))
    )
    holdout_df = examples.filter(f"ingest_ts >= {utc_midnight(cutoff)}")
    scored_df = score_risk(
        examples.filter("is_settled"), holdout_df, FEATURES, "released", model_path
    )
    return scored_df.select("seq", "record_key", "released", "risk")


def label_reservations(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the first RESERVATION event of each reservation with a ``released`` label.

    To avoid label leakage, reservations placed before ``cutoff`` only count releases before ``cutoff``.
    """
    event_struct = "struct(seq, sku, user_id, ingest_ts, abs(quantity_delta) AS units)"
    reservations = (
        events.filter(is_correlated_event(("RESERVATION", "RELEASE")))
        .groupBy(*RESERVATION_KEY)
        .agg(
            *aliased_columns(
                opening=f"min_by({event_struct}, seq) FILTER (WHERE event_type = 'RESERVATION')",
                released_ts="min(ingest_ts) FILTER (WHERE event_type = 'RELEASE')",
            )
        )
    )
    cutoff_ts = utc_midnight(cutoff)
    is_released = f"released_ts IS NOT NULL AND (released_ts < {cutoff_ts} OR opening.ingest_ts >= {cutoff_ts})"
    return reservations.filter("opening IS NOT NULL").selectExpr(
        "record_key", "opening.*", f"{is_released} AS released"
    )


def _with_sku_release_rates(reservations: DataFrame) -> DataFrame:
    """Add ``sku_rate``, the smoothed leave-one-out release rate of the SKU's settled reservations."""
    settled_df = reservations.filter("is_settled")
    overall_rate = settled_df.selectExpr(
        "(count_if(released) + 1) / (count(*) + 2)"
    ).scalar()
    sku_counts = settled_df.groupBy("sku").agg(
        *aliased_columns(sku_cases="count(*)", sku_releases="count_if(released)")
    )
    joined_df = skew_aware_left_join(
        reservations, sku_counts, ["sku"], row_id="seq"
    ).withColumn("overall_rate", overall_rate)
    release_count = f"coalesce(sku_releases, 0) - IF(is_settled AND released, 1, 0) + {_PRIOR_RESERVATIONS} * overall_rate"
    reservation_count = (
        f"coalesce(sku_cases, 0) - IF(is_settled, 1, 0) + {_PRIOR_RESERVATIONS}"
    )
    return joined_df.selectExpr(
        *reservations.columns, f"({release_count}) / ({reservation_count}) AS sku_rate"
    )
