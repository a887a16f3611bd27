"""Session helpers: building a session and finding shared scratch space.

Jobs that must write intermediate or output files (stream checkpoints, text exports,
state tables) place them under the folder named by ``spark.checkpoint.dir``. On a
cluster that setting points at shared storage, so every executor and a restarted
driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "riverbed",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC is pinned because every event time is an epoch offset; adaptive execution is
    on so joins and shuffles are re-planned from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Transient DataFrame checkpoints of stream jobs are removed once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf[CHECKPOINT_DIR_KEY] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder (one machine,
    so local disk is shared by all its tasks). On a cluster the setting is required:
    writing to a machine-local folder would break when tasks run elsewhere.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage for job output")
        import tempfile

        root = tempfile.mkdtemp(prefix="riverbed-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared scratch root (not created yet)."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    """The shuffle width the session is configured for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run user functions in Python workers (``mapInPandas``,
    ``applyInPandas``, stateful stream functions) call this. The package is zipped into
    the shared scratch folder, on whatever file system that is, and added with
    ``addPyFile``, the same as ``--py-files``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{fresh_dir(spark, 'code')}/riverbed.zip"
    path = sc._jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(archive.getvalue()))
    stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
