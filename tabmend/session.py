"""Session-level helpers: the shared folder jobs write into, and concurrent job submission.

Jobs put the folders they create in the cluster's shared checkpoint folder.

Jobs that write (CSV exports, cleaning jobs, streams) need a location every
executor can reach. They take it from the session: ``spark.checkpoint.dir``
(or a directory set with ``SparkContext.setCheckpointDir``). A machine-local
temporary folder would break on a cluster, so there is no silent fallback.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Independent Spark jobs submitted at once (reports of one job, jobs of a batch, model fits).
CONCURRENT_JOBS = 4


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location all executors can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tabmend/{label}-{uuid.uuid4().hex[:12]}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_concurrently(tasks: list[Callable[[], object]], workers: int = CONCURRENT_JOBS) -> list[object]:
    """Run independent Spark actions from a small thread pool; re-raise the first failure.

    Small jobs rarely fill a cluster on their own; submitting a few at once
    keeps executors busy while each stays an ordinary, restartable job.
    """
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
