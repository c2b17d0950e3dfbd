"""Session settings and the shared output store.

Jobs that persist results write below one root folder, the *store*.  On a
cluster that folder must be shared by all executors, so it is taken from the
session: ``spark.handloom.store`` if set, else the folder named by
``spark.checkpoint.dir``.  Only a local-mode session without either gets a
fresh folder of its own (the tests and small local runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.handloom.store"

# Settings tuned for the job mix: adaptive execution re-plans joins and
# coalesces partitions at runtime, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "handloom") -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new one."""
    found = _checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder there")
    path = tempfile.mkdtemp(prefix="handloom-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def store_root(spark: SparkSession) -> str:
    """Root folder of persisted tables and snapshot versions."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/handloom-store"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run used, below the store, for one job's output."""
    return f"{store_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker) through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(conf).create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


__all__ = [
    "RECOMMENDED_CONF", "STORE_CONF", "build_session", "ensure_checkpoint_dir", "list_dir",
    "new_run_dir", "path_exists", "read_text", "store_root", "write_text",
]
