"""The curated folder: batches of typed trips, which may differ in schema and supersede each other.

A batch that stores mixed-type columns as structs, or supersedes other batches, records this in a
manifest that is committed in the same rename as its data. Readers therefore switch over atomically.
Superseded batches are then moved to the hidden ``_superseded`` folder, with one rename per batch.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.schemas import TRIP_TYPES, ddl
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import batch_folder, scan_parquet

WRITE_MODES = ("append", "overwrite")
SUPERSEDED_DIR = "_superseded"
# Lineage columns added by the daily job: each row's source file and the run that ingested it.
LINEAGE_TYPES = {"file_path": "string", "run_no": "int"}

_BATCH_GLOB = "batch=*"
_MANIFEST_FILE = "_batch.json"
_RECORDS_DIR = "_records"


def validate_write_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")


def _read_manifests(folder: Folder) -> dict[str, dict]:
    paths = folder.matching(f"{_BATCH_GLOB}/{_MANIFEST_FILE}")
    return {path.partition("/")[0]: folder.read_json(path) for path in paths}


def settle(folder: Folder) -> list[str]:
    """Complete pending post-commit moves, even from an interrupted job; return the batch names."""
    for path in folder.matching(f"{_BATCH_GLOB}/{_RECORDS_DIR}"):
        folder.move(path, f"{_RECORDS_DIR}/{path.partition('/')[0]}")
    for name, manifest in _read_manifests(folder).items():
        for superseded in filter(folder.has, manifest["replaces"]):
            folder.move(superseded, f"{SUPERSEDED_DIR}/{name}/{superseded}")
    return folder.matching(_BATCH_GLOB)


def migrate_unbatched_files(folder: Folder) -> list[str]:
    """Move all unbatched files, such as those appended by plain writers, into a single batch.

    The folder is moved as a whole and its batches are moved back, so the cost does not grow with
    the number of files. An interrupted migration is completed by the next call.
    """
    parent = folder.parent
    staging_name = f"_gathering-{folder.name}"
    staging_folder = parent / staging_name
    if folder.count_matching("[^_.]*") > folder.count_matching(_BATCH_GLOB):
        parent.move(folder.name, f"{staging_name}/loose")
    if staging_folder.has("loose"):
        for path in staging_folder.matching(f"loose/{{_*,{_BATCH_GLOB}}}"):
            staging_folder.move(path, path.removeprefix("loose/"))
        staging_folder.move("loose", f"batch=loose-{uuid.uuid4().hex}")
    if staging_folder.exists():
        parent.move(staging_name, folder.name)
    return settle(folder)


def publish_batch(
    trips: DataFrame,
    batch: Folder,
    replaces: Sequence[str] = (),
    record: DataFrame | None = None,
    validate: Callable[[str], None] | None = None,
) -> None:
    """Publish trips as ``batch``, superseding the batches named in ``replaces``.

    ``record`` is committed atomically with the batch and retained after it is superseded; see
    :func:`read_records`. ``validate`` receives the staging path and may raise to abort the commit.
    """
    mixed = {
        field.name: field.dataType.names[0]
        for field in trips.schema
        if field.name in TRIP_TYPES and isinstance(field.dataType, StructType)
    }
    with batch.publishing() as staging_folder:
        trips.write.parquet(staging_folder.path)
        if validate:
            validate(staging_folder.path)
        if record is not None:
            record.write.parquet(f"{staging_folder}/{_RECORDS_DIR}")
        if mixed or replaces:
            staging_folder.write_json(
                _MANIFEST_FILE, {"mixed": mixed, "replaces": list(replaces)}
            )
    if replaces or record is not None:
        settle(batch.parent)


def read_records(folder: Folder, schema: str) -> DataFrame:
    """Read the record tables of all batches ever published. Assumes :func:`settle` has run."""
    paths = [
        f"{folder}/{_RECORDS_DIR}/{name}" for name in list_recorded_batches(folder)
    ]
    return scan_parquet(folder.spark, paths, schema)


def list_recorded_batches(folder: Folder) -> list[str]:
    return folder.names(_RECORDS_DIR)


def was_published(batch: Folder) -> bool:
    """Return whether the batch was published, even if it has since been superseded."""
    return (
        batch.is_complete()
        or batch.parent.count_matching(f"{SUPERSEDED_DIR}/*/{batch.name}") > 0
    )


def write_curated(
    trips: DataFrame, path: str, batch_id: str | None = None, mode: str = "append"
) -> bool:
    """Append trips to the curated folder, or replace its contents in ``overwrite`` mode.

    Pass a ``batch_id`` to make the write idempotent: retries are no-ops that return ``False``.
    """
    validate_write_mode(mode)
    batch = batch_folder(trips.sparkSession, path, batch_id or uuid.uuid4().hex)
    if was_published(batch):
        return False
    publish_batch(
        trips,
        batch,
        migrate_unbatched_files(batch.parent) if mode == "overwrite" else (),
    )
    return True


def _cast_numeric_member_sql(name: str, member: str) -> str:
    """Build SQL that casts a mixed-type column's numeric member to its trip schema type.

    A double cast to bigint becomes null unless it is a whole number within range.
    """
    member_sql = f"{name}.{member}"
    if (member, TRIP_TYPES[name]) != ("double", "bigint"):
        return f"CAST({member_sql} AS {TRIP_TYPES[name]})"
    fits_bigint_sql = f"{member_sql} = rint({member_sql}) AND {member_sql} < {2.0**63}D"
    return f"if({fits_bigint_sql}, try_cast({member_sql} AS bigint), NULL)"


def _read_batch_group(
    spark: SparkSession,
    paths: Sequence[str],
    mixed: Mapping[str, str],
    extra: Mapping[str, str],
) -> DataFrame:
    """Read batches that share the same mixed-type columns, casting those to scalar types.

    Adds the ``conflicts`` and ``stored_in`` columns.
    """
    struct_types = {
        name: f"struct<{member}: {member}, string: string>"
        for name, member in mixed.items()
    }
    df = scan_parquet(
        spark, paths, ddl(TRIP_TYPES | struct_types | extra), recursive=True
    )
    map_entries_sql = ", ".join(f"'{name}', {name}.string" for name in mixed)
    string_map_sql = f"CAST(map({map_entries_sql}) AS map<string, string>)"
    conflicts_sql = f"map_filter({string_map_sql}, (_, text) -> text IS NOT NULL)"
    metadata_exprs = {"conflicts": conflicts_sql, "stored_in": "_metadata.file_path"}
    casts = {
        name: _cast_numeric_member_sql(name, member) for name, member in mixed.items()
    }
    return df.withColumns(
        {name: F.expr(expr) for name, expr in (metadata_exprs | casts).items()}
    )


def read_curated_with_metadata(
    spark: SparkSession, path: str, extra: Mapping[str, str] = LINEAGE_TYPES
) -> DataFrame:
    """Read the curated folder like :func:`read_curated`, with additional metadata columns.

    These are the ``extra`` columns that batches may contain, ``conflicts`` (a map from column name
    to the string stored in place of a number), and ``stored_in`` (the row's Parquet file).
    """
    folder = Folder(spark, path)
    manifests = _read_manifests(folder)
    superseded = {
        name for manifest in manifests.values() for name in manifest["replaces"]
    }
    if not any(manifest["mixed"] for manifest in manifests.values()) and not any(
        map(folder.has, superseded)
    ):
        return _read_batch_group(spark, [path], {}, extra)
    paths_by_schema = defaultdict(list)
    for name in sorted(set(folder.names()) - superseded):
        mixed = manifests[name]["mixed"] if name in manifests else {}
        paths_by_schema[tuple(mixed.items())].append(f"{folder}/{name}")
    dfs = (
        _read_batch_group(spark, paths, dict(mixed), extra)
        for mixed, paths in paths_by_schema.items()
    )
    return reduce(DataFrame.union, dfs)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated folder with all 15 trip columns, even if some batches lack them.

    For mixed-type columns stored as structs, numeric values are returned and strings become null.
    """
    return read_curated_with_metadata(spark, path, {}).drop("conflicts", "stored_in")
