"""Per-batch state generations and batch-keyed outputs on a shared file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """No rows. The optimizer can tell, so that joins with it cost nothing."""
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return spark.range(0).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def generation_path(root: str, gen: int) -> str:
    return f"{root}/gen={gen}"


def read_generation(spark: SparkSession, root: str, gen: int, schema: StructType | str) -> DataFrame:
    """State as written by micro-batch ``gen``; empty before the first batch, an error if it is missing later."""
    if gen < 0:
        return empty(spark, schema)
    path = generation_path(root, gen)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"the state of micro-batch {gen} is missing: {path}")
    return spark.read.schema(schema).parquet(path)


def newest_number(spark: SparkSession, root: str) -> int | None:
    """The last micro-batch that finished writing its state, or None."""
    return _newest(spark, root, "gen=", 2 ** 62)


def newest_generation(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """The state after the last finished micro-batch; empty if there is none."""
    gen = newest_number(spark, root)
    return read_generation(spark, root, -1 if gen is None else gen, schema)


def write_generation(df: DataFrame, root: str, gen: int) -> None:
    """Write the state after micro-batch ``gen``; a retry of the batch overwrites it."""
    df.write.mode("overwrite").parquet(generation_path(root, gen))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write a micro-batch's output under ``batch_id=N``; a retry overwrites only that batch."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*(partition_by or []), "batch_id").parquet(root)


def write_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a micro-batch's output under ``batch_id=N`` unless it is there already, so that readers who follow the folder see it once."""
    path = f"{root}/batch_id={batch_id}"
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything written by ``write_batch`` under ``root``, with its ``batch_id``; empty if nothing was."""
    schema = f"{schema}, batch_id bigint"
    if not path_exists(spark, root):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(root)


def read_batch(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """What micro-batch ``batch_id`` wrote, from its own folder."""
    path = f"{root}/batch_id={batch_id}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else empty(spark, schema)


def newest_of_keys(base: DataFrame, later: DataFrame, key: list[str], number: str) -> DataFrame:
    """Per key, the row with the greatest ``number``, all columns kept.

    ``base`` holds one row per key, older than those of ``later``: a snapshot or the first micro-batch, which takes in
    all that was there at the start. If ``later`` is small, ``base`` isn't shuffled.
    """
    rest = [c for c in later.columns if c not in key]
    newest = later.groupBy(*key).agg(F.max_by(F.struct(*rest), number).alias("_newest")).select(*key, "_newest.*")
    return base.join(later.select(*key), key, "left_anti").select(*later.columns).unionByName(newest)


def not_landed(batch: DataFrame, landed: DataFrame, batch_id: int, number: str = "offset") -> DataFrame:
    """Rows of a micro-batch, one per ``number``, that no earlier batch landed.

    Only a record's own number proves that it is a copy; records may arrive in any order. Landed rows are
    read in the batch's range of numbers, which the files' statistics narrow down.
    """
    lo, hi = batch.agg(F.min(number), F.max(number)).first()
    if lo is None:
        return batch.where(F.lit(False))
    earlier = landed.where((F.col("batch_id") < batch_id) & F.col(number).between(lo, hi)).select(number)
    return batch.dropDuplicates([number]).join(earlier, number, "left_anti")


def latest_snapshot(spark: SparkSession, folder: str, before_batch: int) -> int | None:
    """The newest finished snapshot ``folder/upto=N`` with ``N < before_batch``, or None."""
    return _newest(spark, folder, "upto=", before_batch)


def _children(spark: SparkSession, folder: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return [s.getPath().getName() for s in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]


def folders_from(spark: SparkSession, root: str, column: str, lowest: int) -> list[str]:
    """The folders ``root/column=N`` with N from ``lowest`` on; only they are listed further when read."""
    if not path_exists(spark, root):
        return []
    names = [name for name in _children(spark, root) if name.startswith(f"{column}=") and name.split("=")[1].lstrip("-").isdigit()]
    return [f"{root}/{name}" for name in sorted(names) if int(name.split("=")[1]) >= lowest]


def read_folders(spark: SparkSession, root: str, schema: str, folders: list[str]) -> DataFrame:
    """Rows of some of the partition folders under ``root``."""
    return spark.read.schema(schema).option("basePath", root).parquet(*folders) if folders else empty(spark, schema)


def _newest(spark: SparkSession, folder: str, prefix: str, below: int) -> int | None:
    if not path_exists(spark, folder):
        return None
    numbers = sorted((int(name[len(prefix):]) for name in _children(spark, folder) if name.startswith(prefix)), reverse=True)
    return next((n for n in numbers if n < below and path_exists(spark, f"{folder}/{prefix}{n}/_SUCCESS")), None)
