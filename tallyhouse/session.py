"""Session settings, the run time (``as_of``) and the shared work folder.

Jobs that store tables or cut lineage need a folder every executor can reach.
On a cluster that folder is the one the cluster names in ``spark.checkpoint.dir``;
it is read from the session and never replaced.  Only a local session with no
such setting (a laptop or a test) gets a fresh folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Run time used when a session does not state one.  Fixed rather than "now",
#: so that rerunning a job over the same extracts yields identical tables.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

#: Session setting that states the run time, ISO format, e.g. ``2025-01-01T00:00:00``.
AS_OF_CONF = "spark.tallyhouse.asOf"

#: Settings a warehouse session should carry.  AQE re-plans joins from real
#: sizes, splits skewed join partitions and coalesces small shuffle output.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyhouse") -> SparkSession:
    """A local session with the warehouse's settings, for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g").config("spark.ui.showConsoleProgress", "false")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_as_of(spark: SparkSession) -> _dt.datetime:
    """The run time of this session's jobs: ``spark.tallyhouse.asOf`` or the fixed default."""
    text = spark.conf.get(AS_OF_CONF, None)
    if not text:
        return DEFAULT_AS_OF
    return _dt.datetime.fromisoformat(text)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder, which also becomes
    its checkpoint folder.  A cluster session without it is an error: a folder
    on one machine would not be seen by the others.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
