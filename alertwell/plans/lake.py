"""Where a deployment keeps each project's table, staging, sample and checkpoint."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from alertwell.operators.tables import sql_string
from alertwell.session import new_namespace, state_root


def quoted(namespace: str) -> str:
    """A namespace of one or more levels with every level quoted."""
    return ".".join(f"`{level}`" for level in namespace.split("."))


@dataclass(frozen=True)
class Lake:
    """Catalog namespace plus a shared root folder for files and checkpoints.

    One table, one staging table, one sample, one schema snapshot and one
    stream checkpoint per project, so projects never mix their state even when
    their run ids are equal. ``namespace`` may name a catalog too, as in
    ``lake.silver``. Staging is always Parquet in Spark's own catalog; with
    tables in another catalog, ``stage_namespace`` says where.
    """

    namespace: str
    root: str
    provider: str = "parquet"
    stage_namespace: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, provider: str = "parquet") -> "Lake":
        ns, root = new_namespace(spark, label)
        return cls(ns, root, provider)

    @classmethod
    def named(cls, spark: SparkSession, catalog: str, namespace: str, provider: str = "parquet") -> "Lake":
        """Tables addressed as ``catalog.namespace.project``; the namespace is created if absent.

        Staging, checkpoints and all else are found again by the two names
        alone, so that a restarted job goes on where an earlier one stopped.
        """
        name = f"{catalog}.{namespace}"
        stage = re.sub("[^a-z0-9]", "_", name.lower()) + f"_{zlib.crc32(name.encode()):08x}_staging"
        root = f"{state_root(spark)}/alertwell/lakes/{stage}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.{quoted(stage)} LOCATION {sql_string(root + '/warehouse')}")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(catalog)}.{quoted(namespace)}")
        return cls(f"{catalog}.{namespace}", root, provider, f"spark_catalog.{stage}")

    def table(self, project: str) -> str:
        return f"{quoted(self.namespace)}.`{project}`"

    def stage(self, project: str) -> str:
        return f"{quoted(self.stage_namespace or self.namespace)}.`{project}_stage`"

    def coverage(self, project: str) -> str:
        return f"{quoted(self.stage_namespace or self.namespace)}.`{project}_coverage`"

    def coverage_path(self, project: str) -> str:
        return f"{self.root}/coverage/{project}"

    def commits(self) -> str:
        return f"{quoted(self.namespace)}.`offset_commits`"

    def quarantine(self) -> str:
        return f"{quoted(self.namespace)}.`quarantine`"

    def sample_path(self, project: str) -> str:
        return f"{self.root}/schemas/{project}/sample"

    def snapshot_path(self, project: str) -> str:
        return f"{self.root}/schemas/{project}/snapshot"

    def checkpoint(self, project: str) -> str:
        return f"{self.root}/checkpoints/{project}"
