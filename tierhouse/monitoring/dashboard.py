"""Dashboard job that writes each panel to its own table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tierhouse.monitoring import incidents, panels
from tierhouse.runtime import materialize
from tierhouse.sources.tables import Table

HISTORY_DAYS = 8


def publish_panels(
    runs: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    now: datetime,
    lookback_days: int = HISTORY_DAYS,
) -> dict[str, Table]:
    """Overwrite the panel tables in ``output_dir`` and return them by name.

    The run log and the catalog are read once, which reduces load on the scheduler's database and
    gives all panels a consistent snapshot.
    """
    runs = materialize(runs)
    catalog = materialize(catalog)
    panel_dfs = {
        "latest_status": panels.latest_status(runs),
        "outcome_trend": panels.outcome_trend(runs),
        "history": panels.history(runs, now - timedelta(days=lookback_days), now),
        "catalog": panels.catalog_page(catalog),
        "job_health": incidents.job_health(catalog, runs),
    }
    tables = {}
    for name, df in panel_dfs.items():
        tables[name] = Table(runs.sparkSession, f"{output_dir}/{name}", df.schema)
        tables[name].overwrite(df)
    return tables
