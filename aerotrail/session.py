"""Session helpers: building a session and finding the shared work area.

Library functions never create a session; these helpers serve command-line
use and tests. Jobs that cut lineage or keep streaming state need a folder
every executor can reach. That folder is the cluster's ``spark.checkpoint.dir``
(or the SparkContext checkpoint directory). Only a local-mode session without
one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "aerotrail", **conf: str) -> SparkSession:
    """Create or reuse a session with AQE on, UTC time and the UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**LOCAL_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if local and unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "this job keeps state or cuts lineage there"
        )
    root = tempfile.mkdtemp(prefix="aerotrail-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_area(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/aerotrail-work/{name}-{uuid.uuid4().hex[:12]}"
