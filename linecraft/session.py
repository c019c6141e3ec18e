"""Where jobs keep the folders they create.

Jobs that store intermediate tables, state or checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Each run takes a
new, uniquely named sub-folder, so reruns never collide and nothing has to be
cleared.  Only when the setting is absent *and* Spark runs in local mode does
a private temporary folder stand in for it; on a cluster a missing setting is
an error, because a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_local_fallback: str | None = None


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir``."""
    global _local_fallback
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _context_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs keep their state and intermediate tables there")
    if _local_fallback is None:
        _local_fallback = tempfile.mkdtemp(prefix="linecraft-")
    try:
        spark.sparkContext.setCheckpointDir(_local_fallback)
    except Exception:
        pass
    return _local_fallback


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the work root."""
    return f"{work_root(spark)}/linecraft/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new run folder and read back, so that it is computed
    once however often it is used."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``linecraft`` importable in Python workers before a job runs
    Python code there (pandas-based operators and stateful streams).

    The package is zipped once per application and handed to
    ``SparkContext.addPyFile``, which distributes it to every executor.
    Nothing happens when the package already sits on the workers' path.
    """
    import os
    import zipfile

    try:
        sc = spark.sparkContext
        app = sc.applicationId
    except Exception:
        sc, app = None, f"connect-{id(spark)}"
    if app in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zip_path = tempfile.mkstemp(prefix="linecraft-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    if sc is not None:
        sc.addPyFile(zip_path)
    else:
        spark.addArtifacts(zip_path, pyfile=True)
    _shipped.add(app)
