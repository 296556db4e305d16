"""Session-level helpers: where stage tables live and how input tables load.

Stage tables, models and reports are written under a shared store folder.
On a cluster that folder must be visible to every executor, so it is derived
from the session's ``spark.checkpoint.dir`` (or ``panelcast.store.dir``).  Only
a local-mode session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "panelcast.store.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        current = tempfile.mkdtemp(prefix="panelcast-ckpt-")
        sc.setCheckpointDir(current)
    return current


def store_root(spark: SparkSession) -> str:
    """Shared folder that holds stage tables, models and reports."""
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        base = checkpoint_dir(spark)
        # setCheckpointDir appends a random sub-folder; keep the parent stable.
        base = os.path.dirname(base.rstrip("/")) or base
        root = base.rstrip("/") + "/panelcast-store"
        spark.conf.set(STORE_CONF, root)
    return root


_CODE_TAG: list[str] = []


def code_tag() -> str:
    """Hash of the package source, so stored stages never outlive the code
    that built them."""
    if not _CODE_TAG:
        h = hashlib.sha1()
        pkg = os.path.dirname(os.path.abspath(__file__))
        for base, _, names in sorted(os.walk(pkg)):
            for n in sorted(names):
                if n.endswith(".py"):
                    with open(os.path.join(base, n), "rb") as fh:
                        h.update(fh.read())
        _CODE_TAG.append(h.hexdigest()[:10])
    return _CODE_TAG[0]


def input_state(spark: SparkSession, source_dir: str) -> str:
    """Names, sizes and times of all files under ``source_dir``, as text."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


def dataset_store(spark: SparkSession, source_dir: str) -> str:
    """Store folder reserved for stage tables built from one input folder, in
    its present state, by this version of the code."""
    state = source_dir.rstrip("/") + "\n" + input_state(spark, source_dir)
    tag = hashlib.sha1(state.encode("utf-8")).hexdigest()[:12]
    return f"{store_root(spark)}/{code_tag()}-{tag}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with other runs."""
    return f"{store_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table ``name`` from ``source_dir`` (Parquet)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``panelcast`` importable in Python workers, once per context.

    The package is zipped and added with ``addPyFile``, which distributes it
    to every executor; clusters that install the package need nothing.
    """
    with _SHIPPING:  # jobs may start from several threads
        _ship_once(spark.sparkContext)


_SHIPPING = threading.Lock()


def _ship_once(sc) -> None:
    if getattr(sc, "_panelcast_shipped", False):
        return
    import importlib.util
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="panelcast-pyfiles-"), "panelcast.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(pkg):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(base, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    if importlib.util.find_spec("panelcast") is not None:
        sc.addPyFile(out)
    sc._panelcast_shipped = True


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over all task slots.

    Per-group Python stages do real work on small inputs; an explicit
    partition count keeps adaptive execution from coalescing their groups
    into a few tasks, and the following ``groupBy`` reuses this partitioning.
    """
    ship_package(df.sparkSession)
    n = max(2, df.sparkSession.sparkContext.defaultParallelism * 2)
    return df.repartition(n, *keys)
