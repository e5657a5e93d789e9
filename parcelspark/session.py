"""Session helpers: geometry functions and the shared checkpoint folder.

The geometry functions are JVM-side Spark SQL functions (see ``parcelspark/jvm``) over the JTS library
that ships with Spark. They are added to a running session on first use, so no start-up setting is
needed; Spark ships the jar to executors itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

JAR_PATH = os.path.join(os.path.dirname(__file__), "jvm", "parcelspark-geometry.jar")
_REGISTRAR = "parcelspark.geometry.GeometryFunctions"
_MARK = "parcelspark.geometry.registered"


def ensure_geometry(spark: SparkSession) -> None:
    """Registers the ``ps_*`` geometry functions in ``spark`` once per session."""
    if spark.conf.get(_MARK, "false") == "true" and spark.catalog.functionExists("ps_shape"):
        return
    spark.sql(f"ADD JAR '{JAR_PATH}'")
    jvm = spark.sparkContext._jvm
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    cls = jvm.java.lang.Class.forName(_REGISTRAR, True, loader)
    session_cls = jvm.java.lang.Class.forName("org.apache.spark.sql.SparkSession", True, loader)
    params = spark.sparkContext._gateway.new_array(jvm.java.lang.Class, 1)
    params[0] = session_cls
    args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 1)
    args[0] = spark._jsparkSession
    cls.getMethod("register", params).invoke(None, args)
    spark.conf.set(_MARK, "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage, keep streaming progress or publish run folders write below it. On a
    cluster it must be set; only a local-mode session without it gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="parcelspark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the shared checkpoint folder, unique to this call."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    It is computed once, and Spark knows its size and rows: it can then broadcast a small one, and split a
    hot key of the other side when joining a large one. (Joined straight to an aggregation on the join key,
    that key's rows would all meet in one task.)
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Makes ``parcelspark`` importable in Python workers (the live feed's data source runs there).

    On a cluster the package is installed on the executors or passed with ``--py-files``; a local
    session gets a zip of the package, built once and added with ``addPyFile``, which serves the file
    from the driver.
    """
    sc = spark.sparkContext
    if spark.conf.get("parcelspark.package.shipped", "false") == "true" or not sc.master.startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="parcelspark-"), f"parcelspark-{uuid.uuid4().hex[:8]}.zip")
    import zipfile

    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    spark.conf.set("parcelspark.package.shipped", "true")
