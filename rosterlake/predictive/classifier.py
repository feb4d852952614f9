"""Training, persistence and scoring for binary logistic regression models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import union_all
from rosterlake.sources.store import TableStore

# Feature hashing avoids a pass over the data to index categories, and handles null and unseen values.
_NUM_HASHED_FEATURES = 4096
# Light L2 regularisation gives a unique solution for collinear categories and speeds up convergence.
_REG_PARAM = 0.02
# Floating-point sums vary with task order in their last digits; round scores well above that noise.
_SCORE_DECIMALS = 6


def train(
    store: TableStore, model_name: str, examples: DataFrame, features: Sequence[str]
) -> None:
    """Fit a classifier to the boolean ``label`` of ``examples`` and save it to the store as ``model_name``.

    String and boolean features are categorical. Null numeric features are treated as zero.
    """
    # Add one featureless example per class so the fit is defined even with little or no training data.
    prior = store.spark.range(2, numPartitions=1).selectExpr("id = 1 AS label")
    training_data = materialize(
        union_all([examples, prior]).select(*features, F.col("label").cast("double"))
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            ),
            LogisticRegression(regParam=_REG_PARAM),
        ]
    )
    with store.transaction() as transaction:
        pipeline.fit(training_data).save(transaction.new_artifact(model_name))


def score(
    store: TableStore, model_name: str, df: DataFrame, output_column: str
) -> DataFrame:
    """Score ``df`` with the stored model, adding the positive-class probability as ``output_column``."""
    model = PipelineModel.load(store.current().artifact(model_name))
    probability = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias(output_column))
