"""The fleet-health report: summary, hottest devices, worst error rates and watchlist CPU.

All four sections are computed at one shared report instant. The summary, the
hottest devices and the error rates all derive from the same per-device totals
of the last 24 hours. Each section needs different columns of those totals, so
left to itself the optimizer would prune them differently and scan the
readings three times; the totals (one row per device) are therefore
checkpointed once and the three sections read the stored copy.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.time import lookback_cutoff
from fleetlens.plans.defaults import DAY, DEFAULT_WATCHLIST, REPORT_AS_OF
from fleetlens.plans.reports import (
    error_rates_from_totals,
    hottest_from_totals,
    named_totals,
    recent_rollup,
    summary_from_totals,
    watchlist_hourly_cpu,
    watchlist_names,
)
from fleetlens.sources.inputs import TableSet
from fleetlens.workspace import cut_lineage

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("errors", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("error_rate_pct", T.DoubleType()),
        T.StructField("bucket", T.TimestampType()),
        T.StructField("avg_cpu", T.DoubleType()),
        T.StructField("max_cpu", T.DoubleType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("total_devices", T.LongType()),
        T.StructField("total_readings", T.LongType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("total_errors", T.LongType()),
    ]
)

WATCHLIST_LOOKBACK = timedelta(hours=3)


def fleet_report_tables(
    readings: DataFrame,
    devices: DataFrame,
    watchlists: DataFrame,
    as_of: datetime,
    rollup: DataFrame | None = None,
    k_hottest: int = 5,
    k_errors: int = 10,
    watchlist: str = DEFAULT_WATCHLIST,
) -> dict[str, DataFrame]:
    """The four report sections at one instant, as separate DataFrames.

    ``rollup`` is the hourly rollup the watchlist section reads; when omitted it
    is built from the readings of the hours the section needs.
    """
    totals = cut_lineage(named_totals(readings, devices, as_of, DAY, "device_name", "location"))
    if rollup is None:
        rollup = recent_rollup(readings, lookback_cutoff(as_of, WATCHLIST_LOOKBACK))
    return {
        "summary": summary_from_totals(totals),
        "hottest": hottest_from_totals(totals, k_hottest),
        "error_rates": error_rates_from_totals(totals).limit(k_errors),
        "watchlist": watchlist_hourly_cpu(
            rollup, devices, watchlist_names(watchlists, watchlist), as_of, WATCHLIST_LOOKBACK
        ),
    }


def union_sections(tables: dict[str, DataFrame]) -> DataFrame:
    """One table of all sections: ``section`` names the part; columns a part lacks are NULL."""
    parts = []
    for name, df in tables.items():
        cols = []
        for field in REPORT_SCHEMA.fields:
            if field.name == "section":
                cols.append(F.lit(name).alias("section"))
            elif field.name in df.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fleet_report(
    readings: DataFrame,
    devices: DataFrame,
    watchlists: DataFrame,
    as_of: datetime,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """The whole report as one table with a ``section`` column."""
    return union_sections(fleet_report_tables(readings, devices, watchlists, as_of, rollup))


def fleet_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return fleet_report(t.readings(), t.devices(), t.watchlists(), REPORT_AS_OF)


def report_after_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the incoming batches, refresh the stored rollup for the loaded hours, then report.

    Valid arrivals join the readings table (invalid ones go to quarantine); the
    stored rollup's hours that the new rows touch are recomputed, however old; the
    report then reads the updated readings table at one instant.
    """
    from fleetlens.plans.loading import LoadPaths, import_readings, ingest_batches
    from fleetlens.plans.rollups import refresh_loaded_hours, store_rollup
    from fleetlens.schemas import READING_COLUMNS
    from fleetlens.sources.tables import read_stored_readings
    from fleetlens.workspace import new_work_dir

    t = TableSet(spark, tables_dir)
    work = new_work_dir(spark, "report-after-load")
    paths = LoadPaths.under(work)
    import_readings(t.readings(), paths.readings)
    checked = ingest_batches(t.arrivals(), t.devices(), paths)
    readings = read_stored_readings(spark, paths.readings)

    rollup_path = f"{work}/rollup"
    store_rollup(t.rollup_snapshot(), rollup_path)
    new_rows = checked.where("valid").select(*READING_COLUMNS)
    refresh_loaded_hours(readings, new_rows, rollup_path, work)

    return fleet_report(readings, t.devices(), t.watchlists(), REPORT_AS_OF)
