"""Where jobs keep what they store.

Stored answers, quarantine and merge tables and streaming progress go under one
shared root: ``chainfold.output.dir`` when the session sets it, else a folder inside
the cluster's shared ``spark.checkpoint.dir``. Only when neither is set, as in a local
run, a fresh local folder is created and also made the checkpoint directory.

Everything under the root is namespaced by the library version, so tables and stream
progress written in an older layout are never mixed into new ones.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

from chainfold import __version__

OUTPUT_CONF = "chainfold.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder that jobs write under (see module docstring)."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{configured.rstrip('/')}/checkpoints")
        return configured.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext._conf.get(CHECKPOINT_CONF, None)
    current = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        root = f"{checkpoint.rstrip('/')}/chainfold"
    elif current:
        root = f"{current.rstrip('/')}/chainfold"
    elif not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {OUTPUT_CONF} or {CHECKPOINT_CONF} to a folder that all executors share")
    else:
        local = tempfile.mkdtemp(prefix="chainfold-")
        spark.sparkContext.setCheckpointDir(f"{local}/checkpoints")
        root = f"{local}/output"
    spark.conf.set(OUTPUT_CONF, root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`output_root`, inside this library version's namespace."""
    return "/".join([output_root(spark), f"v{__version__}", *parts])


def input_tag(data_dir: str) -> str:
    """A folder name that tells apart the outputs of different input folders."""
    clean = data_dir.rstrip("/")
    name = clean.rsplit("/", 1)[-1] or "root"
    return f"{name}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def output_path_for(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path under :func:`output_root` reserved for outputs derived from ``data_dir``."""
    return output_path(spark, input_tag(data_dir), *parts)
