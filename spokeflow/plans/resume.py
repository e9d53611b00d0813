"""A checkpointed raw-table-to-statistics run that can resume after any interruption."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import SparkSession

from spokeflow.plans.aggregate import aggregate_trips
from spokeflow.plans.curate import curate_table
from spokeflow.plans.runs import Run
from spokeflow.sources.folders import Folder
from spokeflow.sources.snapshots import NAME_FORMAT, snapshot_path, snapshot_run_id

STAGES = ("curate", "snapshot")


@dataclass(frozen=True)
class ResumableRun:
    """Curates an entire raw table, then publishes statistics for exactly those rows.

    Each completed stage writes a checkpoint under ``records_folder``, keyed by run ID. Calling
    :meth:`execute` again skips checkpointed stages. Stages are also idempotent: one that completed
    but was interrupted before checkpointing detects its existing output and does not run again.
    """

    spark: SparkSession
    run: Run
    database: str
    table: str
    curated_folder: str
    output_base: str
    records_folder: str

    def execute(
        self, run_time: datetime | None = None, stop_after: str = "snapshot"
    ) -> str:
        """Run the pending stages through ``stop_after`` and return that stage's output folder.

        The first attempt's run time is persisted, so every retry targets the same snapshot.
        """
        if stop_after not in STAGES:
            raise ValueError(f"stop_after must be one of {STAGES}, not {stop_after!r}")
        started_at = self._once("start", (run_time or datetime.now(UTC)).isoformat)
        batch_path = self._once("curate", self._curate)
        if stop_after == "curate":
            return batch_path
        first_run_time = datetime.fromisoformat(started_at)
        return self._once(
            "snapshot", lambda: self._snapshot(batch_path, first_run_time)
        )

    def finished_stages(self) -> list[str]:
        return [stage for stage in STAGES if self._records().has(f"{stage}.json")]

    def _records(self) -> Folder:
        return Folder(
            self.spark, f"{self.records_folder}/run={quote(self.run.run_id, safe='')}"
        )

    def _once(self, stage: str, run_stage) -> str:
        checkpoints = self._records()
        name = f"{stage}.json"
        if not checkpoints.has(name):
            checkpoints.write_json(
                name, {"result": run_stage(), "at": datetime.now(UTC).isoformat()}
            )
        return checkpoints.read_json(name)["result"]

    def _curate(self) -> str:
        return curate_table(
            self.spark, self.database, self.table, self.curated_folder, self.run
        )

    def _snapshot(self, batch_path: str, run_time: datetime) -> str:
        path = snapshot_path(self.output_base, run_time)
        folder = Folder(self.spark, path)
        if folder.is_complete():
            if snapshot_run_id(self.spark, path) == self.run.run_id:
                return path
        elif folder.exists():
            # A non-atomic object store rename can leave partial output. Keep it for inspection.
            name = run_time.strftime(NAME_FORMAT)
            folder.parent.move(name, f"_incomplete-{name}-{uuid.uuid4().hex}")
        return aggregate_trips(
            self.spark, batch_path, self.output_base, self.run, run_time
        )
