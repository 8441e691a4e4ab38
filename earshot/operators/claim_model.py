"""A claim classifier trained with Spark ML and applied on the executors.

The model stands in for the remote classifier: a deterministic sample of
transcripts is labelled by the classifier backend (one call each), the model
is fitted on that sample, and every transcript is then scored inside the
executors' tasks with no service call.  Texts are split on white space
without changing case, hashed into a sparse term vector and fed to a
logistic regression; fitting is distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16


def claim_pipeline(features: int = FEATURES, reg: float = 0.01) -> Pipeline:
    """Tokens, hashed binary term vector, and an L1-regularised logistic regression.

    The L1 penalty keeps the few decisive terms: with a few hundred labelled
    transcripts and many rare words, an unpenalised fit follows the noise.
    """
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="\\s+", toLowercase=False)
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=features, binary=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                            probabilityCol="_probability", rawPredictionCol="_raw",
                            regParam=reg, elasticNetParam=1.0, maxIter=30)
    return Pipeline(stages=[tokens, tf, lr])


def fit_claim_model(labelled: DataFrame, text_col: str = "text", label_col: str = "flagged",
                    features: int = FEATURES, reg: float = 0.01) -> PipelineModel:
    """Fit on (text, label) rows; repeated deliveries of one text count once per label."""
    data = (labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
                            F.col(label_col).cast("double").alias("_label"))
                    .dropna().dropDuplicates())
    return claim_pipeline(features, reg).fit(data)


def label_sample(transcripts: DataFrame, fraction: float = 0.3) -> Column:
    """A deterministic membership test for the labelled sample (about ``fraction`` of transcripts)."""
    bucket = F.pmod(F.xxhash64("session_id", "window_start"), F.lit(1000))
    return bucket < F.lit(int(round(fraction * 1000)))


def apply_claim_model(model: PipelineModel, transcripts: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``is_fake_news`` and the model's probability ``score`` to every transcript."""
    scored = model.transform(transcripts.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))))
    return scored.select(
        *transcripts.columns,
        (F.col("_prediction") == 1.0).alias("is_fake_news"),
        vector_to_array(F.col("_probability"))[1].alias("score"),
    )
