"""Versioned storage for fitted Spark ML models, so retraining never overwrites an earlier model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from crawlframe.sources.folders import Folder

_FINISHED = "_FINISHED"


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model as the next version under `path`."""
    folder = Folder(spark, path)
    version = f"{max(map(int, filter(str.isdigit, folder.names())), default=0) + 1:06d}"
    model.save(f"{folder.path}/{version}")
    folder.create_text(f"{version}/{_FINISHED}", "")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest fully saved model version under `path`."""
    folder = Folder(spark, path)
    for version in reversed(folder.names()):
        if folder.has(f"{version}/{_FINISHED}"):
            return PipelineModel.load(f"{folder.path}/{version}")
    raise FileNotFoundError(f"no saved model in {path}")
