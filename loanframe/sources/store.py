"""The model store: runs, saved models, dictionaries and registry versions.

A store is a folder of append-only Parquet tables, optionally layered over a
read-only seed folder holding the delivered tables. Every write appends rows
stamped with a revision; readers take the latest revision per key. Appends
commit through Spark's file commit protocol, so a stopped job leaves either
all of its rows or none, and because writers repeat a run's rows under the
same key, rerunning a job replaces rows rather than adding second copies.

Layout under ``root``::

    runs/experiment_id=<id>/      runs, partitioned by experiment
    artifacts/                    one row per saved model (run_id key)
    dictionaries/                 category codes per saved model
    versions/                     registry versions ((name, version) key)
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql import functions as F

from loanframe import schema as S
from loanframe.sources.tables import read_table

_KEYS = {
    "runs": ["experiment_id", "run_id"],  # an experiment filter reaches its partition
    "artifacts": ["run_id"],
    "dictionaries": ["run_id"],
    "versions": ["name", "version"],
}
_SEED = {
    "runs": ("model_runs", S.RUNS_SCHEMA),
    "artifacts": ("model_artifacts", S.ARTIFACTS_SCHEMA),
    "dictionaries": ("category_codes", S.CODES_SCHEMA),
    "versions": ("model_versions", S.VERSIONS_SCHEMA),
}


def revision_now() -> int:
    """A revision stamp: microseconds since the epoch."""
    return time.time_ns() // 1000


@dataclass
class ModelStore:
    """Append-only model store at ``root`` over an optional seed folder; without root, the seed alone."""

    spark: SparkSession
    root: str | None = None
    seed: str | None = None

    def _path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _written(self, table: str) -> DataFrame | None:
        if self.root is None:
            return None
        _, schema = _SEED[table]
        path = self._path(table)
        try:
            declared = StructType([*schema.fields, StructField("revision", LongType())])
            df = self.spark.read.schema(declared).parquet(path)
        except Exception as err:  # path does not exist yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                    or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], "revision")

    def read(self, table: str, revisions: bool = False) -> DataFrame:
        """Current rows of ``table``: latest revision per key over seed and appends.

        With ``revisions`` each row keeps the stamp of its last write, 0 for
        delivered rows.
        """
        rows = self._current(table)
        return rows if revisions else rows.drop("revision")

    def _current(self, table: str) -> DataFrame:
        name, schema = _SEED[table]
        parts = []
        if self.seed:
            parts.append(read_table(self.spark, self.seed, name)
                         .withColumn("revision", F.lit(0).cast("long")))
        written = self._written(table)
        if written is not None:
            parts.append(written)
        if not parts:
            return self.spark.createDataFrame([], StructType([*schema.fields, StructField("revision", LongType())]))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        if len(parts) == 1 and self.seed and written is None:
            return rows
        if table == "dictionaries":
            # a dictionary is saved as a whole: all rows of its last save count. Delivered rows
            # are the oldest, so only the runs saved since are compared, which are few.
            last = written.groupBy("run_id").agg(F.max("revision").alias("last"))
            return (rows.join(last, "run_id", "left").where(F.col("last").isNull() | (F.col("revision") == F.col("last")))
                    .select(*parts[0].columns))
        latest = Window.partitionBy(*_KEYS[table]).orderBy(F.col("revision").desc())
        return (rows.withColumn("__rank", F.row_number().over(latest))
                .where(F.col("__rank") == 1).drop("__rank"))

    def runs(self) -> DataFrame:
        return self.read("runs")

    def artifacts(self) -> DataFrame:
        return self.read("artifacts")

    def dictionaries(self) -> DataFrame:
        return self.read("dictionaries")

    def versions(self) -> DataFrame:
        return self.read("versions")

    def served_candidates(self) -> DataFrame:
        """name, run_id of runs registered under a name after their last row was written.

        A candidate tag is good for one promotion: a job stopped after
        registering its winners finds them here when it runs again, while a run
        tagged anew can be promoted again, whatever versions it had before.
        """
        tagged = self.read("runs", revisions=True).select("run_id", F.col("revision").alias("tagged"))
        return (self.read("versions", revisions=True).join(tagged, "run_id").where(F.col("revision") > F.col("tagged"))
                .select("name", "run_id").distinct())

    def experiments(self) -> DataFrame:
        if not self.seed:
            return self.spark.createDataFrame([], S.EXPERIMENTS_SCHEMA)
        return read_table(self.spark, self.seed, "experiments")

    def append(self, table: str, rows: DataFrame, revision: int | None = None) -> None:
        """Append ``rows`` (the table's columns) under one revision stamp."""
        _, schema = _SEED[table]
        rev = revision_now() if revision is None else revision
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields],
                          F.lit(rev).cast("long").alias("revision"))
        writer = out.write.mode("append")
        if table == "runs":
            writer = writer.partitionBy("experiment_id")
        writer.parquet(self._path(table))

    def model_location(self, run_id: str) -> str:
        """Where a saved model lives: ``<root>/artifacts#<run_id>``."""
        return f"{self._path('artifacts')}#{run_id}"

    def save_models(self, artifacts: DataFrame, dictionaries: DataFrame,
                    revision: int | None = None) -> None:
        """Save models and their dictionaries; dictionaries are written first."""
        rev = revision_now() if revision is None else revision
        self.append("dictionaries", dictionaries, rev)
        self.append("artifacts", artifacts, rev)

    def load_model_rows(self, run_id: str | None = None, location: str | None = None) -> DataFrame:
        """The stored artifact row of a run, by run id or by its model location."""
        if location is not None:
            path, _, run_id = location.rpartition("#")
            if path.rstrip("/") != self._path("artifacts"):
                return ModelStore(self.spark, path.rsplit("/", 1)[0]).load_model_rows(run_id)
        return self.artifacts().where(F.col("run_id") == run_id)
