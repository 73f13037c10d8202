"""The four datasets used by the dashboard."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.analytics import reports
from lotledger.session import run_concurrently
from lotledger.sources.tables import store

PANELS = {
    "metrics": reports.headline_metrics,
    "daily_max_offer": reports.daily_max_offer,
    "top_latest_prices": reports.top_latest_prices,
    "top_final_prices": reports.top_final_prices,
}


def refresh_dashboard(history_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite each panel's dataset under ``output_dir`` and return the stored data by name."""
    write_tasks = [
        partial(store, build_panel(history_df), f"{output_dir}/{name}")
        for name, build_panel in PANELS.items()
    ]
    return dict(zip(PANELS, run_concurrently(history_df.sparkSession, *write_tasks)))


def panel_entries(panels: dict[str, DataFrame]) -> DataFrame:
    """Union all panels into one schema for charting: panel, position, label and value."""
    metrics_df = panels["metrics"]
    timestamp_text = F.substring(F.col("latest_snapshot").cast("string"), 1, 19)
    metrics_map = F.map_from_arrays(
        F.lit(metrics_df.columns), F.array(*metrics_df.columns)
    )
    unpivoted_df = metrics_df.withColumn(
        "latest_snapshot", F.translate(timestamp_text, "- :", "").cast("long")
    ).select(F.posexplode(metrics_map))
    day_number = F.row_number().over(Window.orderBy("scraped_date"))
    entries = {
        "metrics": unpivoted_df.select(F.col("pos") + 1, "key", "value"),
        "daily_max_offer": panels["daily_max_offer"].select(day_number, "*"),
        "top_latest_prices": panels["top_latest_prices"],
        "top_final_prices": panels["top_final_prices"],
    }
    return reduce(
        DataFrame.union, [_as_panel(F.lit(name), df) for name, df in entries.items()]
    )


def _as_panel(name: Column, df: DataFrame) -> DataFrame:
    return df.toDF("position", "label", "value").select(
        name.alias("panel"),
        "position",
        F.col("label").cast("string"),
        F.col("value").cast("long"),
    )
