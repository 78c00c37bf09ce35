"""The network as a ``pyspark.ml`` Estimator and Model, for use in ML pipelines.

``NetworkRegressor.fit`` runs the distributed full-batch trainer of
:mod:`tollcast.operators.mlp`; ``NetworkModel.transform`` appends the
prediction as column expressions, one projection per layer.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed, HasStepSize
from pyspark.sql import DataFrame

from tollcast.operators.mlp import NetSpec, fit_mlp, group_key, predict_columns, weights_frame


class _NetworkParams(HasLabelCol, HasPredictionCol, HasMaxIter, HasSeed, HasStepSize):
    featureCols = Param(Params._dummy(), "featureCols", "input columns, in input order", TypeConverters.toListString)
    hiddenSizes = Param(Params._dummy(), "hiddenSizes", "neurons per hidden layer", TypeConverters.toListInt)
    activation = Param(Params._dummy(), "activation", "hidden activation: logistic or tanh", TypeConverters.toString)
    optimizer = Param(Params._dummy(), "optimizer", "adam or gd", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(
            labelCol="volume", predictionCol="prediction", maxIter=200, seed=42, stepSize=0.03,
            hiddenSizes=[3, 3], activation="logistic", optimizer="adam",
        )


class NetworkRegressor(Estimator, _NetworkParams):
    """Fully connected regressor with a logistic output, trained on full batches by Spark jobs."""

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol="volume", predictionCol="prediction", hiddenSizes=None,
                 activation="logistic", optimizer="adam", stepSize=0.03, maxIter=200, seed=42):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "NetworkModel":
        fit = fit_mlp(
            dataset,
            self.getOrDefault(self.featureCols),
            self.getLabelCol(),
            hidden=self.getOrDefault(self.hiddenSizes),
            activation=self.getOrDefault(self.activation),
            optimizer=self.getOrDefault(self.optimizer),
            step=self.getStepSize(),
            max_iter=self.getMaxIter(),
            seed=self.getSeed(),
        )
        model = NetworkModel(fit.spec, fit.weights[group_key(())])
        return self._copyValues(model)


class NetworkModel(Model, _NetworkParams):
    """A trained network; ``weights_table`` gives its weights in the stored layout."""

    def __init__(self, spec: NetSpec | None = None, weights: np.ndarray | None = None):
        super().__init__()
        self.spec = spec
        self.weights = weights

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict_columns(
            dataset, self.spec, self.weights, self.getOrDefault(self.featureCols), self.getPredictionCol()
        )

    def weights_table(self, spark) -> DataFrame:
        return weights_frame(spark, self.spec, self.weights)
