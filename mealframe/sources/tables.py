"""Readers and writers for the engine's tables.

Inputs are read with fixed schemas and selected by column name. A missing input
table is reported and read as an empty table, so a job over partial inputs
still runs. Outputs go under a storage root that the cluster shares.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from mealframe.sources.schemas import TABLES

log = logging.getLogger("mealframe")

STORAGE_CONF = "spark.mealframe.storageDir"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read `<data_dir>/<name>.<fmt>` with its fixed schema.

    Columns are picked by name, so files with extra or reordered columns read
    the same. A missing table is logged and returned empty with the schema.
    """
    schema = schema or TABLES[name]
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    if not _exists(spark, path):
        log.warning("input table %s is missing at %s; treating it as empty", name, path)
        return spark.createDataFrame([], schema)
    if fmt == "csv":
        return read_csv_by_header(spark, path, schema)
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(*[_clean(f) for f in schema.fields])


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan quoted CSV with a header, picking columns by header name.

    Every field is read as text and cast to the schema type; extra columns are
    ignored and a column missing from the header reads as null.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .option("mode", "PERMISSIVE").csv(path))
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present \
            else F.lit(None).cast(f.dataType)
        if isinstance(f.dataType, DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def _clean(field):
    """Select a column by name; a floating NaN becomes SQL NULL (a missing value)."""
    c = F.col(field.name)
    if isinstance(field.dataType, DoubleType):
        return F.nanvl(c, F.lit(None).cast("double")).alias(field.name)
    return c


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables, snapshots, models and checkpoints.

    Uses `spark.mealframe.storageDir` when set, else a folder under the cluster's
    `spark.checkpoint.dir`, else one under the SQL warehouse directory.
    """
    root = spark.conf.get(STORAGE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/mealframe"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/mealframe"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD checkpoints have a shared home; keeps one the cluster set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None) or storage_root(spark) + "/checkpoints"
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's outputs; `run` separates independent runs."""
    base = f"{storage_root(spark)}/{job}"
    return f"{base}/{run}" if run else base


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise `df` as a Parquet table in the shared checkpoint folder.

    Reading the table back drops the lineage, so a lost executor re-reads stored
    rows instead of recomputing the stage. Unlike an RDD checkpoint, the stage
    is computed once and stored in columnar form.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stages/{name}-{new_run_id()}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """The finished versions in `folder`, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f.getPath().toString() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(p for p in found if "/version=" in p and _exists(spark, f"{p}/_SUCCESS"))


def new_version(folder: str) -> str:
    """A folder for the next version; runs that save at the same time get folders of their own."""
    return f"{folder}/version={time.time_ns():020d}-{new_run_id()}"


def finish_version(spark: SparkSession, path: str) -> None:
    """Put a version of several tables in force; until then readers see the one before."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, True).close()


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` beside the earlier versions in `folder` and read it back.

    Readers of an earlier version are not disturbed, and a failure leaves the
    last complete version in force.
    """
    path = new_version(folder)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def input_key(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A key that changes when a file of the named tables is added, removed or rewritten."""
    files = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        found = fs.listFiles(path, True) if fs.exists(path) else None
        while found is not None and found.hasNext():
            file = found.next()
            files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr((data_dir.rstrip("/"), sorted(files))).encode()).hexdigest()[:16]


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite `path` with `df` as Parquet."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)
