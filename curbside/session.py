"""Session defaults and shared storage locations.

Every job runs on the caller's ``SparkSession``. ``build_session`` is a convenience for
scripts and tests; it pins the settings the jobs rely on (UTC session time, ANSI SQL,
adaptive execution with skew handling).

Jobs that store results (tables, models, feature views, change logs) write below a
folder the caller passes in. When the caller gives none, ``run_folder`` derives one
from the cluster's shared ``spark.checkpoint.dir``, so nothing lands on a
machine-local disk of the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "curbside",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or pass an explicit output folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a storing job."""
    return f"{shared_root(spark)}/curbside/{label}-{uuid.uuid4().hex[:12]}"
