"""Training, persistence and scoring for models that use token features."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketloom.sources.store import Store

NUM_HASHED_FEATURES = 2**14

# L2 regularization strength, in examples: weights of tokens rarer than this shrink heavily to zero.
_PRIOR_EXAMPLES = 30
_OPTIMIZER_PARAMS = {"standardization": False, "maxIter": 100, "tol": 1e-4}
_MODEL_TABLE = "model"


@dataclass(frozen=True)
class TokenModel:
    """Specification of a model that predicts `label` from `tokens` into an `estimate` column.

    Attributes:
        stages: Builds the Spark ML stages that follow feature hashing, given the example count.
        estimate: Extracts the prediction from the fitted pipeline's output.
        uninformed: The fallback prediction when the training set is empty.
    """

    stages: Callable[[int], list[Estimator]]
    estimate: Callable[[PipelineModel], Column]
    uninformed: float | None

    def fit(self, examples: DataFrame, root: str) -> None:
        """Train on `(tokens, label)` rows and overwrite the model saved under `root`."""
        examples = examples.select("tokens", "label")
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        )
        with Store(examples.sparkSession, root).commit() as transaction:
            transaction.notes["examples"] = count = examples.count()
            if count:
                model = Pipeline(stages=[hashing_tf, *self.stages(count)]).fit(examples)
                model.save(transaction.new_folder(_MODEL_TABLE, examples.schema))

    def score(self, df: DataFrame, root: str) -> DataFrame:
        """Add `estimate` using the model saved under `root`, with `tokens` as its only input."""
        store = Store(df.sparkSession, root)
        if store.notes.get("examples") == 0:
            return df.withColumn("estimate", F.lit(self.uninformed))
        model = PipelineModel.load(store.folders(_MODEL_TABLE)[0])
        scored = model.transform(df.select("tokens", F.struct("*").alias("row")))
        return scored.select("row.*", self.estimate(model).alias("estimate"))


# Predicts the positive class probability for a 0/1 label.
BINARY_CLASSIFIER = TokenModel(
    lambda count: [
        LogisticRegression(regParam=_PRIOR_EXAMPLES / 4 / count, **_OPTIMIZER_PARAMS)
    ],
    lambda _: F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)),
    uninformed=0.5,
)

# Predicts the expected value of a numeric label.
REGRESSOR = TokenModel(
    lambda count: [
        LinearRegression(regParam=_PRIOR_EXAMPLES / count, **_OPTIMIZER_PARAMS)
    ],
    lambda _: F.col("prediction"),
    uninformed=0.0,
)

# Predicts the most likely of the labels seen in training, as a string.
MULTICLASS_CLASSIFIER = TokenModel(
    lambda _: [
        StringIndexer(inputCol="label", outputCol="choice"),
        NaiveBayes(labelCol="choice", smoothing=0.3),
    ],
    lambda model: F.get(F.lit(model.stages[1].labels), F.col("prediction").cast("int")),
    uninformed=None,
)
