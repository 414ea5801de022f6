"""Plan replenishment of low stock using surplus at other locations."""

from pyspark.sql import DataFrame

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.functions.text import stock_key
from shelfledger.operators.efficiency import OUTFLOW_DAYS
from shelfledger.operators.running import windows


def plan(levels: DataFrame, outflows: DataFrame, cover_days: int) -> DataFrame:
    """Plan the ``units`` of each ``sku`` to move from ``origin`` to ``destination``. A null origin means a new order.

    Each location targets ``cover_days`` of its recent outflow. The largest deficits are filled first, from
    the largest surpluses. Their running totals are sorted together, and each interval between consecutive
    totals is one transfer, which avoids a cross join of locations. Each SKU's window has one row per location.
    """
    with_outflows = levels.filter(f"record_key = {stock_key()}").join(
        outflows, "record_key", "left"
    )
    target_stock_expr = f"(CAST(coalesce(outflow, 0) AS DECIMAL(19, 0)) * {cover_days} + {OUTFLOW_DAYS - 1}) DIV {OUTFLOW_DAYS}"
    imbalances = with_columns(
        with_outflows, need=f"{target_stock_expr} - available_to_sell"
    ).filter("need != 0")
    priority_window = windows(["sku"], ["abs(need) DESC", "location_id"])["through"]
    running_total_expr = f"IF(need > 0, sum(greatest(need, 0)) OVER {priority_window}, sum(greatest(-need, 0)) OVER {priority_window})"
    descending_windows = windows(["sku"], ["reach DESC", "need"])
    transfer_columns = aliased_columns(
        destination=f"last(IF(need > 0, location_id, NULL), true) OVER {descending_windows['through']}",
        origin=f"last(IF(need < 0, location_id, NULL), true) OVER {descending_windows['through']}",
        units=f"reach - lead(reach, 1, 0) OVER {descending_windows['ordered']}",
    )
    return (
        with_columns(imbalances, reach=running_total_expr)
        .select("sku", *transfer_columns)
        .filter("destination IS NOT NULL AND units > 0")
    )
