"""Classify riders as customers or subscribers using logistic regression on bucketed features.

Every feature is a low-cardinality categorical, so one scan aggregates the archive into a bounded
table of weighted feature combinations. The optimiser iterates over that table, not over the trips.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.models.features import log_bucket_sql, with_trip_features
from spokeflow.sources.folders import Folder
from spokeflow.sources.scratch import materialize

_NUM_HASH_FEATURES = 2**13
# Each expression yields an integer category code. Null is treated as a separate category.
_CATEGORIES = {
    # Keep the exact year: kiosks fill in a default for riders who do not provide one.
    "born": "if(age IS NULL, int(birth_year IS NULL), birth_year)",
    "gender_code": "if(gender IN (0, 1, 2), gender, NULL)",
    "time_of_week": "12 * int(weekend) + hour DIV 2",
    "length": log_bucket_sql("tripduration", unit=60),
    "pace": f"if(is_loop, 0, {log_bucket_sql('try_divide(tripduration, km)', 60, per_doubling=2)})",
}
_UNKNOWN = -1_000


def _with_categories(trips: DataFrame) -> DataFrame:
    return with_trip_features(trips).selectExpr(
        "*",
        *(
            f"coalesce({expr}, {_UNKNOWN}) AS {name}"
            for name, expr in _CATEGORIES.items()
        ),
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    cols = list(_CATEGORIES)
    hasher = FeatureHasher(
        inputCols=cols,
        categoricalCols=cols,
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return hasher.transform(df)


def train_user_type_model(trips: DataFrame, path: str) -> None:
    """Train on all trips labelled exactly Customer or Subscriber and save the model to ``path``."""
    combinations = (
        _with_categories(trips.filter("usertype IN ('Customer', 'Subscriber')"))
        .groupBy(*_CATEGORIES, F.expr("double(usertype = 'Customer') AS label"))
        .count()
    )
    # Laplace smoothing: one pseudo-count per label keeps the odds finite if a label never occurs.
    prior = trips.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    train_df = materialize(combinations, "examples").unionByName(
        prior, allowMissingColumns=True
    )
    # A fixed prior on the weights, so regularisation weakens as the training set grows.
    reg_param = 1e-3 + 50 / train_df.selectExpr("sum(count)").first()[0]
    regression = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-4)
    model = regression.fit(_with_feature_vector(train_df))
    with Folder(trips.sparkSession, path).publishing() as staging_dir:
        model.save(f"{staging_dir}/classifier")


def predict_user_types(trips: DataFrame, path: str) -> DataFrame:
    """Add ``customer_probability`` and ``predicted_usertype`` using the model saved at ``path``."""
    model = LogisticRegressionModel.load(f"{path}/classifier")
    scored = model.transform(_with_feature_vector(_with_categories(trips)))
    probability = vector_to_array(F.col("probability"))[1].alias("customer_probability")
    return scored.select(*trips.columns, probability).withColumn(
        "predicted_usertype",
        F.expr("if(customer_probability >= 0.5, 'Customer', 'Subscriber')"),
    )
