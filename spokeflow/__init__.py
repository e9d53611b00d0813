"""PySpark batch and streaming jobs that compute statistics from bike-share trip files.

The main pipeline steps, from landing files to a warehouse table, can be imported from here.
"""

import sys

from pyspark import cloudpickle

from spokeflow.functions.geo import central_angle_cos, great_circle_km
from spokeflow.functions.times import measurement_year
from spokeflow.operators.curation import curate_trips
from spokeflow.operators.fields import drop_null_fields
from spokeflow.operators.inference import infer_schema, resolve_choice
from spokeflow.operators.mapping import apply_mapping
from spokeflow.operators.statistics import (
    derive_features,
    distance_stats,
    duration_stats,
    preview,
    project_measures,
    station_year_stats,
)
from spokeflow.plans.daily import run_pipeline
from spokeflow.sources.catalog import (
    load_table,
    query_external,
    register_table,
    scan_catalog,
)
from spokeflow.sources.curated import read_curated, write_curated
from spokeflow.sources.landing import scan_raw
from spokeflow.sources.parquet import scan_parquet
from spokeflow.sources.snapshots import read_snapshot, write_snapshot
from spokeflow.streaming.ingest import ingest_new_files

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.2.0"

__all__ = [
    "apply_mapping",
    "central_angle_cos",
    "curate_trips",
    "derive_features",
    "distance_stats",
    "drop_null_fields",
    "duration_stats",
    "great_circle_km",
    "infer_schema",
    "ingest_new_files",
    "load_table",
    "measurement_year",
    "preview",
    "project_measures",
    "query_external",
    "read_curated",
    "read_snapshot",
    "register_table",
    "resolve_choice",
    "run_pipeline",
    "scan_catalog",
    "scan_parquet",
    "scan_raw",
    "station_year_stats",
    "write_curated",
    "write_snapshot",
]
