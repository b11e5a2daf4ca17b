"""MLlib tree ensembles that load their trees from the JVM lazily.

PySpark discovers a model's parameters by reading every attribute that is not a plain property. That
includes ``trees``, which takes about a hundred JVM calls per tree.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml import classification


class _LazyTreesMixin:
    @property
    def trees(self) -> list:
        """The trees of the ensemble."""
        return super().trees


class RandomForestClassificationModel(
    _LazyTreesMixin, classification.RandomForestClassificationModel
):
    """A fitted random forest."""


class GBTClassificationModel(_LazyTreesMixin, classification.GBTClassificationModel):
    """Fitted gradient-boosted trees."""


class RandomForestClassifier(classification.RandomForestClassifier):
    """Fits a random forest."""

    def _create_model(self, java_model: Any) -> RandomForestClassificationModel:
        return RandomForestClassificationModel(java_model)


class GBTClassifier(classification.GBTClassifier):
    """Fits gradient-boosted trees."""

    def _create_model(self, java_model: Any) -> GBTClassificationModel:
        return GBTClassificationModel(java_model)
