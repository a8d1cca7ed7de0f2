"""Where jobs write their tables.

A job writes into a shared folder so that any executor, and a rerun after a
lost executor, sees the same files.  The folder is taken from the session:
``spark.cadenza.output.dir`` when set, otherwise a ``cadenza`` folder under
``spark.checkpoint.dir``.  Each run gets its own sub-folder, so a job never
overwrites a table it is reading; incremental jobs keep one folder per input.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.cadenza.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names, set to a fresh local one only in local mode."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/cadenza"
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-"))
        return shared_dir(spark)
    raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a folder every executor can reach")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder where an incremental ``job`` over ``inputs`` keeps its progress: the same for every run."""
    return f"{shared_dir(spark)}/{job}/{hashlib.sha1(chr(10).join(inputs).encode()).hexdigest()[:16]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later stages and retries
    start from these files rather than recomputing the plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there and is a folder."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(jpath) and store.getFileStatus(jpath).isDirectory()


def table_state(spark: SparkSession, root: str, name: str) -> str:
    """Name, size and modification time of each file of a landed table: another text once its data change."""
    out = []
    for path in (f"{root.rstrip('/')}/{name}.{kind}" for kind in ("parquet", "csv")):
        if exists(spark, path):
            jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(jpath, True)
            while found.hasNext():
                file = found.next()
                out.append(f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}")
    return "\n".join(sorted(out))


def materialize_once(df: DataFrame, path: str) -> DataFrame:
    """Like ``materialize``, but reuse a complete earlier write at ``path`` (a restart keeps its snapshot)."""
    spark = df.sparkSession
    if exists(spark, f"{path}/_SUCCESS"):
        return spark.read.schema(df.schema).parquet(path)
    return materialize(df, path)
