"""The crawl job: infer the schema of the landed files and publish it to the catalog."""

from pyspark.sql import DataFrame

from spokeflow.operators.inference import infer_schema
from spokeflow.sources.landing import LandingTable
from spokeflow.sources.scratch import materialize


def crawl(landing: LandingTable) -> DataFrame:
    """Read every accepted file in full, create or update the table, and return the column profile.

    Columns that are empty or mix numbers and text are published as strings to avoid data loss.
    """
    landing.check_new_files()
    profile = materialize(infer_schema(landing.read_text(), landing.header), "profile")
    numeric_columns = profile.filter("inferred_type IN ('bigint', 'double')")
    landing.publish(
        dict(numeric_columns.select("column_name", "inferred_type").collect())
    )
    return profile
