"""Where jobs write their outputs, staged tables and streaming checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that lost executors and restarted drivers find it
again.  Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folders made for local sessions that run without the setting, by application id.
_local_roots: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, or a new local folder for local sessions."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    app = spark.conf.get("spark.app.id", "local")
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="logsift-")
        spark.sparkContext.setCheckpointDir(_local_roots[app])
    return _local_roots[app]


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_root(spark)}/logsift/{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself earlier in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
