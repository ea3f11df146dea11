"""Session helpers: a configured local session for command-line use and the shared work folder."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "murmur", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    On a cluster leave ``master`` unset so the launcher decides; AQE coalesces shuffle
    partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold these session settings inside the block. A stream that starts there keeps them."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, landed output and saved models.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own; a cluster without it is refused, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="murmur-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it.

    A path without a scheme belongs to the cluster's default file system, as it does for Spark's readers.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    system, hadoop_path = file_system(spark, path)
    return system.exists(hadoop_path)


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished file or folder its final name, in one step. The name must be free."""
    system, old = file_system(spark, source)
    new = file_system(spark, target)[1]
    system.mkdirs(new.getParent())
    if system.exists(new) or not system.rename(old, new):
        raise FileExistsError(f"can't move to {target}")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file."""
    system, hadoop_path = file_system(spark, path)
    stream = system.create(hadoop_path, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    system, hadoop_path = file_system(spark, path)
    stream = system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors' Python workers (once per application).

    Python UDFs that use the package's own code need it on the workers; a cluster
    launch would pass it with ``--py-files``, and this does the same from a running
    session by zipping the package into the work folder and adding it to the context.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("murmur", os.path.relpath(full, package_dir)))
    archive = f"{fresh_dir(spark, 'py-files')}/murmur.zip"
    write_bytes(spark, archive, buffer.getvalue())
    sc.addPyFile(file_system(spark, archive)[1].toString())
    _SHIPPED.add(key)
