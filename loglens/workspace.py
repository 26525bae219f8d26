"""Where jobs put intermediate and output folders.

Jobs that need scratch space (staged tables, stream checkpoints, embedded
report databases) take it from the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster. Only a
local session without that setting gets a private folder under the system
temporary directory, and it is registered as the checkpoint folder so that
``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if unset locally."""
    root = spark.conf.get(_CONF, None)
    if not root:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "jobs keep staged data and stream checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="loglens-")
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not opt.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
