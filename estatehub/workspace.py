"""Shared job context: a configured Spark session, the input datasets and the table store."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from estatehub.session import configure
from estatehub.settings import Settings
from estatehub.sources.inputs import Inputs
from estatehub.storage.folders import Folder, get_shared_scratch_dir
from estatehub.storage.store import Store


class Workspace:
    """Context for a single run over one input directory."""

    def __init__(
        self, spark: SparkSession, input_dir: str, settings: Settings | None = None
    ):
        self.spark = configure(spark)
        self.settings = settings or Settings()
        self.inputs = Inputs(spark, input_dir, self.settings.input_paths)
        self.store = Store(spark, self.settings.store_dir)

    @property
    def lasting(self) -> Settings:
        """Settings that let later runs reuse this run's store, even if it is temporary."""
        return dataclasses.replace(self.settings, store_dir=self.store.root.path)

    @property
    def scratch(self) -> Folder:
        """Shared directory for intermediate data that a job's result reads after the job returns."""
        return get_shared_scratch_dir(self.spark)

    def fingerprint(self, df: DataFrame) -> str | None:
        """Return a cache key that changes whenever `df` may have changed, or None to always recompute."""
        return None
