"""Where jobs keep their outputs and lineage cuts.

Jobs write reports, quarantines and stream checkpoints below the shared
folder the cluster names in ``spark.checkpoint.dir``. When that setting is
missing on a local session (tests, notebooks) a fresh folder is made and set;
on a cluster a missing setting is an error, since a machine-local folder is
not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder: ``<shared>/blotter/<parts...>``."""
    return "/".join([shared_dir(spark), "blotter", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return output_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def published_path(spark: SparkSession, *parts: str) -> str:
    """A path that stays the same from run to run: ``<spark.checkpoint.dir>/blotter/<parts...>``.

    The session's own checkpoint folder has a new name in every session, so
    results that later runs replace lie beside it. Without the setting, a local
    session keeps them in its own folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        return output_path(spark, *parts)
    return "/".join([configured.rstrip("/"), "blotter", *parts])
