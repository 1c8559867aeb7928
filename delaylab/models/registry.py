"""Save and load fitted pipelines by name."""

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from delaylab.parallel import run_concurrently
from delaylab.sources.filesystem import Folder


class ModelRegistry:
    """A directory of fitted pipelines, each saved with its vocabulary and scaling parameters.

    A pipeline is published under its name only once fully written, and is never overwritten. Stages
    are stored in numbered subdirectories in MLlib's native format. Each takes several small jobs to
    write or read, so they are processed concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._folder = Folder(spark, self._path)

    def has(self, name: str) -> bool:
        """Return whether a pipeline with this name exists."""
        return self._folder.contains(name)

    def save(self, name: str, pipeline: PipelineModel) -> None:
        """Save a pipeline under ``name``, which must not already exist."""
        staging_dir = f"_writing-{uuid4().hex}"
        write_tasks = [
            partial(stage.save, f"{self._path}/{staging_dir}/stage-{index:03d}")
            for index, stage in enumerate(pipeline.stages)
        ]
        run_concurrently(self._spark, write_tasks)
        self._folder.rename(staging_dir, name)

    def load(self, name: str) -> PipelineModel:
        """Load the pipeline saved under ``name``."""
        path = f"{self._path}/{name}"
        if not self.has(name):
            raise FileNotFoundError(f"No model has been saved to {path}")
        read_tasks = [
            partial(
                DefaultParamsReader.loadParamsInstance, f"{path}/{stage}", self._spark
            )
            for stage in Folder(self._spark, path).children()
        ]
        return PipelineModel(run_concurrently(self._spark, read_tasks))

    def load_or_fit(self, name: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
        """Load the named pipeline, or fit and save it on first use so that restarts reuse it."""
        if self.has(name):
            return self.load(name)
        pipeline = fit()
        self.save(name, pipeline)
        return pipeline
