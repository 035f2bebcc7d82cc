"""Logistic regression on low-cardinality features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from spokehouse.sources.scratch import materialize


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Fit a logistic regression for a boolean ``label`` on non-null numeric ``features``.

    Duplicate examples are aggregated into weighted rows, so the input is scanned once and the optimizer iterates
    over a small table. A low-weight pseudo-observation per class keeps the fit defined if either class is missing.
    """
    weighted = df.groupBy(*features, col(label).cast("double").alias("label")).agg(
        count("*").alias("weight")
    )
    prior = df.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0 AS {name}" for name in features), "double(id) AS label", "0.5D AS weight"
    )
    # Sort so that floating-point sums are deterministic and the model is reproducible.
    training = materialize(
        materialize(weighted).unionByName(prior).orderBy(*features, "label", "weight")
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(
        stages=[
            assembler,
            LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4),
        ]
    ).fit(training)


def probability(model: PipelineModel) -> Column:
    """Return the predicted probability as a SQL expression, which avoids building a feature vector per row."""
    assembler, lr_model = model.stages
    terms = (
        f"{weight}D * {name}"
        for weight, name in zip(
            lr_model.coefficients.toArray(), assembler.getInputCols()
        )
    )
    return expr(f"1 / (1 + exp(-({lr_model.intercept}D + {' + '.join(terms)})))")
