"""Create the store's tables empty and expose tables and views to SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesworks import schemas
from seriesworks.sources.store import VersionedStore

STORED_TABLES = {
    "series_metadata": schemas.SERIES_METADATA,
    "observations": schemas.OBSERVATIONS,
    "calculated_metrics": schemas.CALCULATED_METRICS_WIDE,
}


def create_store(spark: SparkSession, root: str, tag: str) -> dict[str, str]:
    """Publish an empty version of each stored table with its declared types.

    Earlier versions stay on disk but are no longer current, which is how the
    store drops and recreates a table without deleting anything.
    """
    store = VersionedStore(spark, root)
    return {name: store.write(name, tag, spark.createDataFrame([], schema)) for name, schema in STORED_TABLES.items()}


def register_views(spark: SparkSession, metrics: DataFrame, metadata: DataFrame,
                   observations: DataFrame | None = None) -> list[str]:
    """Register the stored tables and the panel and snapshot views as temporary views.

    SQL users can then query ``calculated_metrics``, ``series_metadata``,
    ``observations``, ``economic_dashboard_view`` and ``current_snapshot_view``.
    """
    from seriesworks.plans.dashboard import dashboard_panel
    from seriesworks.plans.snapshot import current_snapshot
    views = {"calculated_metrics": metrics, "series_metadata": metadata,
             "economic_dashboard_view": dashboard_panel(metrics),
             "current_snapshot_view": current_snapshot(metrics, metadata)}
    if observations is not None:
        views["observations"] = observations
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
