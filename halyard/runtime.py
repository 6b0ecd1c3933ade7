"""Session-level helpers shared by every job: time zone, scratch space, names.

Jobs that write (tables, exports, stream checkpoints) need a folder every
executor can reach. The cluster names one in ``spark.checkpoint.dir``; we
read it from the session. Only a local session may go without: it gets a
folder of its own, while on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SCRATCH_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so epoch and day arithmetic are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's checkpoints and outputs."""
    root = spark.conf.get(_SCRATCH_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_SCRATCH_CONF} to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="halyard-")
        spark.conf.set(_SCRATCH_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root, unique to one run of one job."""
    return f"{shared_root(spark)}/halyard/{label}-{uuid.uuid4().hex[:12]}"


def table_name(label: str) -> str:
    """A catalog table name unique to one run, so reruns never collide."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def lasting_table(spark: SparkSession, label: str) -> str:
    """The name of a managed table that every run of a job appends to. A
    session without a metastore forgets its tables when the application ends,
    while their files stay, so there the name carries the application's id."""
    if spark.conf.get("spark.sql.catalogImplementation") == "hive":
        return label
    return f"{label}_{spark.sparkContext.applicationId}".replace("-", "_")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
