"""Keep the curated folder in sync with the landing folder as files are added or re-uploaded."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.curation import curate_trips
from spokeflow.operators.inference import infer_schema
from spokeflow.operators.skew import lookup_join
from spokeflow.schemas import TRIP_MAPPING
from spokeflow.sources import curated
from spokeflow.sources.folders import Folder
from spokeflow.sources.landing import LandingTable, filter_to_files
from spokeflow.sources.parquet import batch_folder, scan_parquet
from spokeflow.sources.scratch import workspace

log = logging.getLogger(__name__)

RUN_FILES_SCHEMA = (
    "run_no int, file_path string, status string, row_count bigint, "
    "modified_at timestamp, file_size bigint, column_types map<string, string>"
)

_FILE_VERSION_COLUMNS = ["file_path", "modified_at", "file_size"]
_MAPPING_WITH_ORIGIN = (
    *TRIP_MAPPING,
    *((name, dtype) * 2 for name, dtype in curated.LINEAGE_TYPES.items()),
)


def read_run_files(folder: Folder) -> DataFrame:
    """Return the files that each run recorded as ``new``, ``restated`` or ``refused``."""
    return curated.read_records(folder, RUN_FILES_SCHEMA)


def _latest_run_files(folder: Folder) -> DataFrame:
    """Return the latest :func:`read_run_files` record for each file path."""
    is_latest = F.expr("run_no = max(run_no) OVER (PARTITION BY file_path)")
    return read_run_files(folder).withColumn("is_latest", is_latest).filter("is_latest")


def crawled_types(folder: Folder) -> dict[str, str]:
    """Return the types of columns that are numeric in all current files, without a rescan."""
    file_types = _latest_run_files(folder).select(
        F.explode("column_types").alias("name", "kind")
    )
    columns = (
        file_types.filter("kind != 'null'")
        .groupBy("name")
        .agg(F.collect_set("kind"))
        .collect()
    )
    numeric = {
        name: dtypes for name, dtypes in columns if set(dtypes) <= {"bigint", "double"}
    }
    return {
        name: "double" if "double" in dtypes else "bigint"
        for name, dtypes in numeric.items()
    }


def _find_changed_files(landed_files: DataFrame, folder: Folder) -> DataFrame:
    """Return new deliveries and those whose modification time or size changed, with their URIs."""
    deliveries = landed_files.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"),
        F.sum("file_size").alias("file_size"),
        F.bool_and("accepted").alias("accepted"),
        F.collect_set("file_uri").alias("file_uris"),
    )
    if not curated.list_recorded_batches(folder):
        return deliveries.withColumn("former_rows", F.lit(None).cast("long"))
    recorded = _latest_run_files(folder)
    previous_counts = recorded.selectExpr("file_path", "row_count AS former_rows")
    return deliveries.join(recorded, _FILE_VERSION_COLUMNS, "left_anti").join(
        previous_counts, "file_path", "left"
    )


def _delete_rows_from_files(files: DataFrame, folder: Folder) -> None:
    """Delete the curated rows loaded from ``files``, rewriting only the affected batches."""
    spark = folder.spark
    existing = curated.read_curated_with_metadata(spark, folder.path)
    batch = F.url_decode(F.regexp_extract("stored_in", "/(batch=[^/]+)/[^/]+$", 1))
    affected = (
        lookup_join(existing, files, ["file_path"], "left_semi")
        .select(batch)
        .distinct()
    )
    for (batch_name,) in affected.collect():
        retained_rows = lookup_join(
            scan_parquet(spark, f"{folder}/{batch_name}"),
            files,
            ["file_path"],
            "left_anti",
        )
        new_batch = batch_folder(spark, folder.path, f"restated-{uuid.uuid4().hex}")
        curated.publish_batch(retained_rows, new_batch, replaces=[batch_name])


def _file_report(
    changes: DataFrame, raw: DataFrame, landing: LandingTable, run_no: int
) -> DataFrame:
    profile = infer_schema(raw, landing.header, by=["file_path"]).groupBy("file_path")
    file_stats = profile.agg(
        F.expr("max(n_long + n_double + n_string + n_null) AS row_count"),
        F.expr(
            "map_from_entries(collect_list(struct(column_name, inferred_type))) AS column_types"
        ),
    )
    return changes.join(file_stats, "file_path", "left").selectExpr(
        f"{run_no:d} AS run_no",
        "file_path",
        "if(accepted, if(former_rows IS NULL, 'new', 'restated'), 'refused') AS status",
        "coalesce(row_count, 0) AS row_count",
        "modified_at",
        "file_size",
        "column_types",
    )


def curate_changes(
    landing: LandingTable,
    landed_files: DataFrame,
    folder: Folder,
    run_no: int,
    on_conflict: str,
) -> None:
    """Curate the new or changed ``landed_files``, replacing any rows previously loaded from them.

    Only those files are read, each once. Old rows are deleted first, then the new rows are
    published together with the run's file manifest. Until that succeeds the files still count as
    changed, so an interrupted run is safe to retry.
    """
    with workspace(folder.spark, "daily") as scratch:
        changes = scratch.store(_find_changed_files(landed_files, folder), "changes")
        if changes.isEmpty():
            return
        overwritten = changes.filter("former_rows > 0").select("file_path")
        if curated.list_recorded_batches(folder) and (
            num_restated := overwritten.count()
        ):
            log.warning(
                "Run %d restates %d file(s) that changed after curation",
                run_no,
                num_restated,
            )
            _delete_rows_from_files(overwritten, folder)
        files = changes.filter("accepted").select(
            F.explode("file_uris").alias("file_uri")
        )
        text = filter_to_files(landing.read_text(), files).drop(
            "file_uri", "modified_at", "file_size"
        )
        raw = scratch.store(text, "raw")
        trips = curate_trips(
            raw.withColumn("run_no", F.lit(run_no)), _MAPPING_WITH_ORIGIN, on_conflict
        )
        batch = batch_folder(folder.spark, folder.path, f"landed-{run_no:06d}")
        curated.publish_batch(
            trips, batch, record=_file_report(changes, raw, landing, run_no)
        )
