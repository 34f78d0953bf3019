"""Regression models for the churn, revenue and battle predictions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from ludomart.functions import aliased_columns

# L2 regularization strength, expressed as a number of examples. It only matters for small samples.
PRIOR_EXAMPLES = 20


@dataclass(frozen=True)
class RidgeRegression:
    """A ridge regression, fitted in a few passes by iteratively reweighted least squares.

    Attributes:
        label: SQL expression for the target.
        features: SQL expressions for the features, by name. Values must not be null.
        family: ``binomial`` to predict a probability, ``gaussian`` to predict a continuous value.
    """

    label: str
    features: Mapping[str, str]
    family: str = "binomial"

    def fit(self, train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Fit on ``train_df`` and return a function that adds a ``prediction`` column to a DataFrame."""
        feature_exprs = {
            f"_{name}": f"CAST({expr} AS DOUBLE)"
            for name, expr in self.features.items()
        }
        zero_features = dict.fromkeys(feature_exprs, "0D")

        # Two low-weight synthetic rows keep the fit well defined when the input is empty or all labels are equal.
        synthetic = train_df.sparkSession.range(2, numPartitions=1).select(
            *aliased_columns(**zero_features, label="id", weight="0.01")
        )
        labelled = train_df.select(
            *aliased_columns(
                **feature_exprs, label=f"CAST({self.label} AS DOUBLE)", weight="1D"
            )
        ).union(synthetic)
        reg_param = PRIOR_EXAMPLES / labelled.count()
        stages = [
            VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
            GeneralizedLinearRegression(
                family=self.family, weightCol="weight", regParam=reg_param, tol=1e-2
            ),
        ]
        model = Pipeline(stages=stages).fit(labelled)
        return lambda df: model.transform(
            df.select("*", *aliased_columns(**feature_exprs))
        ).select(*df.columns, "prediction")
