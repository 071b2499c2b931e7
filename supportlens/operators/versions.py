"""Saved models in versions, one of which is in service.

Which one is decided by numbered one-row tables: the highest number that is
committed counts. A promotion that stops half-way leaves no commit marker, so
the model before it stays in service, and readers never see a state between.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from supportlens.operators import model as M
from supportlens.sources.landing import is_committed
from supportlens.workspace import file_system


class ModelVersions:
    """Category models under `root`, a folder that every executor reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def save(self, model: PipelineModel) -> str:
        """Store a model with its label names as a new version; returns the version's name."""
        version = uuid.uuid4().hex
        M.save(model, f"{self.root}/models/{version}")
        return version

    def _promotions(self) -> list[int]:
        """Numbers of all promotions, those that never ended too."""
        fs, path = file_system(self.spark, f"{self.root}/in_service")
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(path)) if fs.exists(path) else []

    def promote(self, version: str) -> None:
        """Put a saved version into service. Of two promotions at once, one fails."""
        fs, path = file_system(self.spark, f"{self.root}/models/{version}")
        if not fs.exists(path):
            raise ValueError(f"no model version {version}")
        number = max(self._promotions(), default=0) + 1
        self.spark.createDataFrame([(version,)], "version string").coalesce(1).write.parquet(f"{self.root}/in_service/{number}")

    def in_service(self) -> str | None:
        """The version in service, if any."""
        for number in reversed(self._promotions()):
            if is_committed(self.spark, path := f"{self.root}/in_service/{number}"):
                return self.spark.read.parquet(path).first().version
        return None

    def load(self) -> PipelineModel:
        """The model in service."""
        return M.load(f"{self.root}/models/{self.in_service()}")
