"""Writing tables: fresh targets, whole-target replacement and the shared work folder.

Writes never append into a target that already holds tables. Each write goes to
a new version folder under the target; only after every table is written is a
small commit record added under `_commits`. It lists the folders that hold each
table, so that a version can share rows with what is stored already: unchanged
tables are not copied, and tables that only grow gain one folder. Readers take the
newest committed version, so a failed write leaves the previous version current and
a reader never sees a mix of old and new files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.util import inheritable_thread_target

COMMITS = "_commits"
#: Independent steps that are planned and run at the same time.
STEPS_AT_ONCE = 8


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (`spark.checkpoint.dir`).

    When neither the setting nor a checkpoint folder of the context exists and
    Spark runs in local mode, a scratch folder is created and made the context's
    checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile
    d = tempfile.mkdtemp(prefix="tavola-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def at_once(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Runs steps that don't depend on each other side by side; their results in order.

    Small jobs spend most of their time on planning and on a few last tasks. Side by side
    they fill the cluster. All steps have ended when this returns or raises the first error.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        return [job.result() for job in [pool.submit(inherit(s)) for s in steps]]


def stored_step(df: DataFrame) -> DataFrame:
    """Stores `df` in a new folder of the shared work folder and returns it read back.

    Later steps start from the stored rows, so that they neither compute them again nor push
    filters into an expensive parse. Spark also learns their real size. A checkpoint keeps
    the size estimated for its plan instead: that estimate multiplies with every join, and
    over rounds of joins it grows until planning takes longer than the work, or fails.
    """
    path = scratch_path(df.sparkSession, "steps")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


COMMIT_SCHEMA = ("stamp long, version string, folder string, "
                 "tables map<string, array<string>>")


def commits(spark: SparkSession, target: str) -> DataFrame | None:
    """The commit records of `target` (see `COMMIT_SCHEMA`), or None without any."""
    try:
        df = spark.read.schema(COMMIT_SCHEMA).json(f"{target}/{COMMITS}/*")
        df.limit(1).collect()
    except Exception as err:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return df


def current_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest committed version of `target`, or None when there is none."""
    c = commits(spark, target)
    row = c.orderBy(F.desc("stamp")).select("folder").first() if c is not None else None
    return f"{target}/{row['folder']}" if row else None


def write_version(spark: SparkSession, target: str, frames: dict[str, DataFrame],
                  version: str | None = None,
                  kept: dict[str, list[str]] | None = None) -> str:
    """Write `frames` as one new version of `target` and commit it.

    `version` names what the version stands for (a stream batch, a replay step);
    every attempt writes into its own new folder, so nothing already stored is
    overwritten, and the newest commit of a name is the one readers take. `kept` lists
    stored folders that belong to the version as they are: a table's frame then holds
    only the rows to add to them. Returns the folder.
    """
    version = version or "v"
    folder = f"{version}-{uuid.uuid4().hex}"
    tables = dict(kept or {})
    paths = {name: f"{target}/{folder}/{name}.parquet" for name in frames}
    at_once(spark, *[partial(df.write.mode("errorifexists").parquet, paths[name])
                     for name, df in frames.items()])
    for name, path in paths.items():
        tables[name] = tables.get(name, []) + [path]
    stamp = time.time_ns()
    (spark.createDataFrame([(stamp, version, folder, tables)], COMMIT_SCHEMA).coalesce(1)
     .write.mode("errorifexists").json(f"{target}/{COMMITS}/{stamp}-{uuid.uuid4().hex}"))
    return f"{target}/{folder}"
