"""Where jobs keep their intermediate and staged data.

Jobs never pick a machine-local folder on a cluster. They write under the shared folder the
session names in ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
fresh temporary folder, which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_APP_FOLDER = "landfall"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of this session, from ``spark.checkpoint.dir``.

    In local mode an unset folder is replaced by a new temporary one; on a cluster an unset folder
    is an error, because executors on other machines could not see a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix=f"{_APP_FOLDER}-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one run of a job, under the shared folder."""
    return f"{checkpoint_root(spark)}/{_APP_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"
