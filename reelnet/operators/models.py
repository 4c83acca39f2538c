"""Learned models on the corpus: genre from plot text, rating from film features.

Both are Spark ML pipelines, so feature extraction and training run as distributed jobs;
the split into training and held-out rows is a column rule supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_classifier(train: DataFrame, text: str, label: str, num_features: int = 1 << 18,
                    smoothing: float = 0.5) -> Pipeline:
    """Fitted pipeline: letter-run tokens → hashed term frequencies → idf → multinomial
    naive Bayes.  The label is indexed, and ``predicted_label`` maps back to its text."""
    from pyspark.ml.feature import IndexToString
    idx = StringIndexer(inputCol=label, outputCol="_label").fit(train)
    stages = [
        idx,
        RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=1),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                   modelType="multinomial", smoothing=smoothing),
        IndexToString(inputCol="_pred", outputCol="predicted_label", labels=idx.labels),
    ]
    return Pipeline(stages=stages).fit(train)


def numeric_features(df: DataFrame, cols: Sequence[str], log_cols: Sequence[str] = (),
                     square_cols: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Each numeric column as a filled value plus a 0/1 'missing' indicator; ``log_cols``
    enter as log1p, and ``square_cols`` also with their square, so a linear model can bend.
    Returns the frame and the names of the new feature columns."""
    out, names = df, []
    for c in cols:
        v: Column = F.col(c).cast("double")
        if c in log_cols:
            v = F.log1p(F.greatest(v, F.lit(0.0)))
        missing = v.isNull() | F.isnan(v)
        out = out.withColumn(f"_f_{c}", F.when(missing, F.lit(0.0)).otherwise(v)) \
                 .withColumn(f"_m_{c}", missing.cast("double"))
        names += [f"_f_{c}", f"_m_{c}"]
        if c in square_cols:
            out = out.withColumn(f"_q_{c}", F.col(f"_f_{c}") * F.col(f"_f_{c}"))
            names.append(f"_q_{c}")
    return out, names


def rating_regressor(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                     label: str, kind: str = "linear", max_iter: int = 60, max_depth: int = 4,
                     reg: float = 0.03, seed: int = 7):
    """Fitted regression on prepared numeric columns and one-hot categories (unseen and
    NULL categories get their own level): ridge-regularised least squares by default, or
    gradient-boosted trees with ``kind='gbt'``."""
    stages, cat_vecs = [], []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_i_{c}", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"_i_{c}", outputCol=f"_o_{c}", handleInvalid="keep"))
        cat_vecs.append(f"_o_{c}")
    stages.append(VectorAssembler(inputCols=list(numeric) + cat_vecs, outputCol="_features"))
    if kind == "gbt":
        stages.append(GBTRegressor(featuresCol="_features", labelCol=label, predictionCol="predicted",
                                   maxIter=max_iter, maxDepth=max_depth, stepSize=0.05, seed=seed,
                                   subsamplingRate=0.8))
    else:
        stages.append(LinearRegression(featuresCol="_features", labelCol=label, predictionCol="predicted",
                                       regParam=reg, elasticNetParam=0.0, standardization=True))
    return Pipeline(stages=stages).fit(train)
