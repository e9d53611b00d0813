"""A persistent trip table that supports upserts of new, late-arriving and corrected trips."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions.times import format_period, parse_iso_date_prefix
from spokeflow.operators.skew import lookup_join
from spokeflow.operators.versions import HAS_TRIP_KEY, latest_per_key, trip_keys
from spokeflow.schemas import ARRIVAL_SCHEMA, TRIP_COLUMNS, TRIP_KEY
from spokeflow.sources.folders import Folder
from spokeflow.sources.parquet import append_batch
from spokeflow.sources.versioned import Batch, VersionedTable


class TripTable:
    """Trips partitioned by start time, with a ``period`` of ``month``, or ``day`` for large fleets.

    The trip key includes the ``starttime`` string, so all versions of a trip share a partition and
    a merge rewrites only the affected partitions. Merged rows keep their ``received_at`` and
    ``arrival_id``, so an older version merged out of order cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "month"):
        partition_expr = format_period(parse_iso_date_prefix("starttime"), period)
        Folder(spark, path).keep_setting("period", period)
        self.stored = VersionedTable(spark, path, ARRIVAL_SCHEMA, partition_expr)

    def load(self, trips: DataFrame, batch: Batch) -> bool:
        """Append archived trips unchanged. Load an archive before merging arrivals into it."""
        archived = trips.select(*TRIP_COLUMNS)
        return self.stored.update(
            batch,
            lambda current: current.unionByName(archived, allowMissingColumns=True),
            archived,
        )

    def merge(self, arrivals: DataFrame, batch: Batch, quarantine_folder: str) -> bool:
        """Upsert the latest arrival for each trip key, replacing all rows with that key.

        Arrivals with a null bike ID or start time have an incomplete key and are quarantined.
        """
        if self.stored.has(batch):
            return False
        append_batch(
            arrivals.filter(f"NOT ({HAS_TRIP_KEY})"), quarantine_folder, str(batch)
        )
        valid_arrivals = arrivals.filter(HAS_TRIP_KEY)
        keys = trip_keys(arrivals)

        def upsert(current: DataFrame) -> DataFrame:
            archived = current.filter("arrival_id IS NULL")
            versions = current.filter("arrival_id IS NOT NULL").unionByName(
                valid_arrivals
            )
            unmatched = lookup_join(archived, keys, TRIP_KEY, "left_anti")
            return unmatched.unionByName(latest_per_key(versions))

        return self.stored.update(batch, upsert, touching=keys)

    def read(self) -> DataFrame:
        """Return all trips with their ``arrival_id``, which is null for archived trips."""
        return self.stored.read().select(*TRIP_COLUMNS, "arrival_id")
