"""Spark config overrides that exercise large-scale code paths on small test datasets."""

from spokeflow.operators.skew import HOT_KEY_SETTING

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_HOT_KEY_THRESHOLD = {HOT_KEY_SETTING: "20"}
SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "0",
}

LARGE_CLUSTER = NO_BROADCAST | LOW_HOT_KEY_THRESHOLD | SMALL_SPLITS
