"""Where jobs keep the tables they store.

Stored outputs, lineage cuts and streaming checkpoints go to the shared folder named
by the session's ``spark.checkpoint.dir``, so that every executor and a restarted
driver see the same files. Callers may always pass an explicit folder instead.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from tripwise import __version__


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, where jobs store their outputs."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "No output folder given and spark.checkpoint.dir is unset; "
            "pass an output folder or set spark.checkpoint.dir to a shared location"
        )
    return base.rstrip("/")


def work_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """Folder that all runs of a job share, one per job, input root and library version."""
    tag = hashlib.sha1(f"{root or ''}|{__version__}".encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/tripwise/{job}/{tag}"


def new_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder of its own for one run of a job, so that results of earlier runs stay readable."""
    return f"{work_folder(spark, job, root)}/run-{uuid.uuid4().hex}"
