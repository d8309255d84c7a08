"""Where jobs keep their checkpoints and published tables.

On a cluster the shared folder comes from `spark.checkpoint.dir`; it is read from the session, never
invented. Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "pesoflow.store.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session, setting one only for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pesoflow-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job: `<store or checkpoint root>/pesoflow/<label>-<id>`."""
    root = spark.conf.get(STORE_CONF, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/pesoflow/{label}-{uuid.uuid4().hex[:12]}"
