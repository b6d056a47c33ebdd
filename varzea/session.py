"""Session helpers: where jobs write tables and checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting (tests, a laptop) gets a fresh
private folder, which is then recorded in the session so later jobs reuse it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        root = root.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its tables"
        )
    root = tempfile.mkdtemp(prefix="varzea-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """The lasting address of the table ``name`` (``<layer>/<table>``) kept for ``data_dir``.

    Every run over the same data folder finds the table of the run before;
    tables of different data folders never mix.
    """
    source = data_dir.rstrip("/")
    own = f"{source.rsplit('/', 1)[-1]}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    return f"{work_root(spark)}/tables/{own}/{name}"


def local_session(app: str = "varzea", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the pipeline expects (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
