"""Scratch space for intermediate results on storage shared across the cluster."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgermill.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a directory in its SQL warehouse.

    On a cluster, raises ``ValueError`` if the fallback is on the driver's local disk.
    """
    sc = spark.sparkContext
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if warehouse_dir.startswith(("file:", "/")) and not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir}/scratch"


class Scratch(Folder):
    """A temporary directory for one run's intermediate results.

    When used as a context manager, it is deleted on exit. Otherwise it lasts until the application
    ends, so a DataFrame returned to the caller can still read from it.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_shared_folder(spark)}/ledgermill-{uuid.uuid4().hex}"
        )
        self._spark = spark
        self.create()
        self._files.deleteOnExit(self._at())

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._at(), True)
        self._files.cancelDeleteOnExit(self._at())

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back.

        This truncates the lineage, survives executor loss, allows column pruning for each consumer,
        and gives the planner accurate size statistics. The upstream shuffle files are no longer
        needed afterwards, so Spark is configured to clean them up immediately.
        """
        spark = df.sparkSession
        path = f"{self.path}/{uuid.uuid4().hex}"
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        # Read with the original session: a micro-batch's cloned session may have AQE disabled.
        return self._spark.read.schema(df.schema).parquet(path)
