"""Track completed job stages with marker files so that a restart can skip them."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from riskloom.sources.files import HadoopPath

log = logging.getLogger(__name__)


class StageRunner:
    """Runs the stages of the job that writes to ``output``. Incomplete stages are rerun, so must be idempotent."""

    def __init__(self, spark: SparkSession, output: str):
        self._finished = HadoopPath(spark, output) / "_finished"

    def run(self, name: str, stage: Callable[[], object]) -> None:
        marker = self._finished / name
        if marker.exists():
            log.info("skipping the finished stage %r", name)
            return
        stage()
        marker.touch()
