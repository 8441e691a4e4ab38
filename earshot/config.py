"""Session settings and work folders.

Jobs that write tables, logs or streaming checkpoints put them under the
shared folder that the cluster names in ``spark.checkpoint.dir``.  The folder
is read from the running session; a job never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Audio format of every stage: 16 kHz, mono, signed 16-bit little-endian PCM.
SAMPLE_RATE = 16000
AUDIO_WINDOW = "4 seconds"
TEXT_WINDOW = "20 seconds"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that all "
            "executors share (or call sparkContext.setCheckpointDir)."
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/earshot/{name}-{uuid.uuid4().hex[:12]}"


def load_properties(path: str, spark: SparkSession | None = None) -> dict[str, str]:
    """Read a Java-style ``key=value`` properties file (``#`` and ``!`` comments).

    With ``spark`` the file is read through Spark, so it may live on any file
    system the cluster reaches; it is a few lines, read once on the driver.
    """
    if spark is not None:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
    props: dict[str, str] = {}
    for raw in lines:
        line = raw.strip()
        if not line or line[0] in "#!":
            continue
        for sep in ("=", ":"):
            if sep in line:
                key, value = line.split(sep, 1)
                props[key.strip()] = value.strip()
                break
    return props
