"""Daily demand forecasting per SKU, using an exponentially weighted level with day-of-week seasonality.

All SKUs are fitted at once using aggregations. The two shared hyperparameters are tuned by
forecasting the last week of the training data from the preceding weeks.
"""

from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.columns import with_columns, aliased_columns, sum_where
from shelfledger.functions.times import utc_date
from shelfledger.models.holdout import get_holdout_start
from shelfledger.models.registry import save_model
from shelfledger.operators.sales import select_demand_events
from shelfledger.operators.validation import filter_valid_events
from shelfledger.session import checkpoint_dataframe
from shelfledger.sources.tables import INVENTORY_EVENTS

HALF_LIVES = (3, 7, 14, 28)
DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Additive smoothing: a SKU's weekday shares have a uniform prior of this many units per day.
_PRIOR_UNITS = 4
# Daily demand above this multiple of the SKU's median is an outlier, assumed to be a barcode scanned as the quantity.
_OUTLIER_FACTOR = 20
_WEEKDAYS = range(7)


class ForecastSettings(NamedTuple):
    """Forecast hyperparameters: the decay half-life in days and the units subtracted from each day's mean.

    The discount is needed because the median minimizes absolute error and is below the mean for sparse demand.
    """

    half_life: int
    discount: float

    def forecast(self) -> str:
        """Return the SQL expression that forecasts demand for a row of ``_explode_days``."""
        return f"greatest(weekly_level_{self.half_life} * share - {self.discount}D, 0)"


def forecast_demand(
    spark: SparkSession, events_path: str, model_path: str
) -> DataFrame:
    """Return actual, prior-week and forecast demand per SKU and day for the log's last week.

    Also saves a model with one row per SKU, and a report of the forecast and naive baseline holdout errors.
    """
    raw_events = INVENTORY_EVENTS.read(spark, events_path)
    cutoff = get_holdout_start(raw_events)
    daily_demand = checkpoint_dataframe(
        aggregate_daily_demand(filter_valid_events(raw_events))
    )
    settings = _select_best_settings(
        _explode_days(fit(daily_demand, cutoff - timedelta(days=7)))
    )

    fitted_df = checkpoint_dataframe(fit(daily_demand, cutoff))
    forecasts = _explode_days(fitted_df).select(
        "sku",
        *aliased_columns(demand_day=f"date_add(DATE '{cutoff}', day_index)"),
        "actual_units",
        "naive_units",
        *aliased_columns(forecast_units=f"round({settings.forecast()}, 6)"),
    )
    error_exprs = {
        f"{method}_error": f"sum(abs({method}_units - actual_units))"
        for method in ("forecast", "naive")
    }
    report = {
        "first_day": cutoff.isoformat(),
        **settings._asdict(),
        **forecasts.agg(*aliased_columns(**error_exprs)).first().asDict(),
    }
    model_df = fitted_df.selectExpr(
        "sku",
        f"weekly_level_{settings.half_life} AS weekly_level",
        "days.share AS day_shares",
    )
    save_model(spark, model_path, model_df.write.parquet, report)
    return forecasts


def aggregate_daily_demand(events: DataFrame) -> DataFrame:
    """Sum the ``units`` sold per SKU and ingestion date."""
    by_sku_day = with_columns(
        select_demand_events(events), demand_day=utc_date("ingest_ts")
    ).groupBy("sku", "demand_day")
    return by_sku_day.agg(*aliased_columns(units="sum(units)"))


def fit(daily_demand: DataFrame, forecast_start: date) -> DataFrame:
    """Fit a weekly level per half-life for each SKU sold before ``forecast_start``.

    The ``days`` array covers the seven days from ``forecast_start``, each with its ``share`` of the week and,
    for evaluation, its ``actual_units`` and ``naive_units``. Days far above the SKU's median are replaced with
    that median so that a data entry error does not distort next week's forecast. The median includes one extra
    one-unit day; otherwise an outlier on a SKU's only day of sales would be its own median and go undetected.
    """

    def weekly_level_expr(half_life: int) -> str:
        decay = 0.5 ** (1 / half_life)
        weighted_sum = sum_where(f"usual_units * pow({decay}D, age - 1)", "age > 0")
        return f"7 * {weighted_sum} * {1 - decay}D / (1 - pow({decay}D, greatest(max(age), 7)))"

    def day_struct_expr(day_index: int) -> str:
        weekday_units = sum_where(
            "usual_units", f"age > 0 AND pmod(-age, 7) = {day_index}"
        )
        return f"""struct(
            ({weekday_units} + {_PRIOR_UNITS}) / ({sum_where("usual_units", "age > 0")} + {7 * _PRIOR_UNITS}) AS share,
            {sum_where("units", f"age = {-day_index}")} AS actual_units,
            {sum_where("units", f"age = {7 - day_index}")} AS naive_units)"""

    demand_with_age = with_columns(
        daily_demand, age=f"date_diff(DATE '{forecast_start}', demand_day)"
    )
    median_expr = (
        "sort_array(array_append(collect_list(units), 1L))[INT(count(*) DIV 2)]"
    )
    medians = (
        demand_with_age.filter("age > 0 AND units > 0")
        .groupBy("sku")
        .agg(*aliased_columns(median_units=median_expr))
    )
    cleaned_units = (
        f"IF(units > {_OUTLIER_FACTOR}D * median_units, median_units, units)"
    )
    by_sku = with_columns(
        demand_with_age.join(medians, "sku", "left"), usual_units=cleaned_units
    ).groupBy("sku")
    level_exprs = {
        f"weekly_level_{half_life}": weekly_level_expr(half_life)
        for half_life in HALF_LIVES
    }
    fitted_df = by_sku.agg(
        *aliased_columns(
            is_known="max(age) > 0",
            days=f"array({', '.join(map(day_struct_expr, _WEEKDAYS))})",
            **level_exprs,
        )
    )
    return fitted_df.filter("is_known").drop("is_known")


def _explode_days(fitted_df: DataFrame) -> DataFrame:
    return fitted_df.selectExpr("*", "posexplode(days) AS (day_index, day)").select(
        "*", "day.*"
    )


def _select_best_settings(validation_df: DataFrame) -> ForecastSettings:
    candidates = [
        ForecastSettings(*values) for values in product(HALF_LIVES, DISCOUNTS)
    ]
    errors = validation_df.selectExpr(
        *(
            f"round(sum(abs({candidate.forecast()} - actual_units)), 3)"
            for candidate in candidates
        )
    ).first()
    return min(zip((error or 0 for error in errors), candidates, strict=True))[1]
