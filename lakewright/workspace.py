"""Where jobs keep the tables, lakes and checkpoints they write.

Every job writes below one shared root: the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must point at storage all
executors reach (HDFS, object store); a local session without it gets a fresh
temporary folder so that tests and single-machine runs still work.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

from lakewright.sources.files import find_files
from lakewright.sources.tables import table_path


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder, which
    is then registered as its checkpoint folder.  Any other session without it
    is refused, because a machine-local folder is not shared by executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if root:
            return root.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    root = root or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="lakewright-")
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, data_dir: str, *tables: str) -> str:
    """The lasting folder of ``job`` for these source tables, so that each run resumes where the last one stopped.

    The folder belongs to the tables' paths and to the oldest file of each.  It stays the same while tables gain files;
    a table that is written anew gets a fresh folder, as its old lake and checkpoint no longer describe it.
    """
    known = []
    for table in tables:
        source = table_path(data_dir, table)
        files = [f for f in find_files(spark, source) if not f.is_folder]
        files = files or [f for f in find_files(spark, f"{source}/[!_.]*") if not f.is_folder]
        oldest = min(((f.written_ms, f.path, f.length) for f in files), default=None)
        known.append(f"{source} {oldest}")
    return f"{shared_root(spark)}/{job}/{'-'.join(tables)}-{hashlib.sha256(' '.join(known).encode()).hexdigest()[:16]}"
