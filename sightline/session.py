"""Session helpers: UTC pinning, sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Every text timestamp the jobs read or write is UTC; Spark renders and parses
# timestamps in the session zone, so each job pins it before building a plan.
UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent) and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def build_session(master: str | None = None, app_name: str = "sightline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    On a cluster ``master`` stays ``None`` so the launcher decides; locally it
    is usually ``local[N]``.  AQE is on so join strategy, partition coalescing
    and skewed-partition splitting are decided from measured sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return ensure_utc(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path set by whoever runs
    the cluster; the jobs never invent a machine-local folder there.  When the
    setting is absent (local runs, tests) a folder under the system temporary
    directory is created once for this session and recorded in the setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    import tempfile

    root = tempfile.mkdtemp(prefix="sightline-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for written intermediate tables."""
    return os.path.join(checkpoint_root(spark), *parts)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (once per SparkContext).

    Only the I/O edges run Python on executors.  On a cluster the package is
    expected to be installed on the executors or passed with ``--py-files``,
    so nothing is done there.  In local mode the workers may start outside
    the package's folder, so the package is zipped into a fresh temporary
    folder of this machine and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_sightline_shipped", False) or not sc.master.startswith("local"):
        return
    import shutil
    import tempfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="sightline-pyfiles-")
    archive = shutil.make_archive(os.path.join(target, "sightline"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="sightline")
    sc.addPyFile(archive)
    sc._sightline_shipped = True
