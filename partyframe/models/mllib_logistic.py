"""L2-penalised logistic regression fitted with Spark MLlib, returned as a name-bound linear model.

MLlib minimises ``mean log loss + reg / 2 * |w|^2`` (intercept unpenalised)
with L-BFGS over distributed gradient aggregates in the JVM. With
``standardization=False`` the penalty applies to the weights as given, so the
caller's feature scaling is respected. Categories are read as sparse vectors, so
a row takes as much room as it has categories, however many levels these have.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partyframe.models.linear import LinearModel


def fit_l2_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    l2: float,
    max_iter: int = 100,
    tol: float = 1e-6,
    categories: Mapping[str, Mapping[str, float]] | None = None,
) -> LinearModel:
    """The model's weights by feature.

    ``categories`` names columns that hold the number of a row's level, from 0, or the number
    of levels for none. Each of their levels is a feature, given by name in order with the value it has in
    the rows of that level; it is 0 in the others.
    """
    levels = {c: own for c, own in (categories or {}).items() if own}
    names = [*features, *[name for own in levels.values() for name in own]]
    if levels:
        # The encoder learns from the column's attribute how many levels there are; the last one, for none, gets no place.
        kinds = {c: {"ml_attr": {"type": "nominal", "num_vals": len(own) + 1}} for c, own in levels.items()}
        numbered = df.select(*features, label, *[F.col(c).cast("double").alias(c, metadata=kinds[c]) for c in levels])
        placed = [f"__{c}" for c in levels]
        encoded = OneHotEncoder(inputCols=[*levels], outputCols=placed, dropLast=True).fit(numbered).transform(numbered)
        joined = VectorAssembler(inputCols=[*features, *placed], outputCol="__levels", handleInvalid="error").transform(encoded)
        values = Vectors.dense([1.0] * len(features) + [v for own in levels.values() for v in own.values()])
        assembled = ElementwiseProduct(scalingVec=values, inputCol="__levels", outputCol="__x").transform(joined)
    else:
        assembled = VectorAssembler(inputCols=names, outputCol="__x", handleInvalid="error").transform(df.select(*names, label))
    lr = LogisticRegression(
        featuresCol="__x",
        labelCol=label,
        regParam=l2,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    fitted = lr.fit(assembled.select("__x", F.col(label).cast("double").alias(label)))
    weights = dict(zip(names, [float(v) for v in fitted.coefficients.toArray()]))
    return LinearModel(weights, float(fitted.intercept))
