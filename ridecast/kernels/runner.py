"""Apply a Java kernel to the groups of a DataFrame, as ``applyInArrow`` does with a Python function.

Tree algorithms access individual elements in a data-dependent order, which is several times faster on the JVM than in
NumPy. The Java sources in this package are compiled on first use by Janino, which Spark bundles for code generation,
and distributed to the executors as a session artifact. No build step is required, and no machine needs a JDK.
"""

from __future__ import annotations

import hashlib
import io
import threading
import weakref
import zipfile
from collections.abc import Sequence
from importlib import resources

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ridecast.operators.blocks import MAX_PARTITIONS

GROUP = "group"

_LOADERS: weakref.WeakKeyDictionary[SparkSession, JavaObject] = (
    weakref.WeakKeyDictionary()
)
_LOADING = threading.Lock()


class Kernel:
    """Wrapper for the ``Kernel.java`` subclass called ``name``, such as ``Forest.Grow``, with integer settings.

    The ``shared`` values are broadcast to all its tasks.
    """

    def __init__(
        self,
        name: str,
        schema: str,
        shared: Sequence[bytes] = (),
        **settings: int | np.ndarray,
    ):
        self.name = name
        self.schema = schema
        self.shared = list(shared)
        self.settings = {
            key: np.asarray(value).tolist() for key, value in settings.items()
        }

    def apply(
        self,
        data: DataFrame | None,
        items: DataFrame,
        num_partitions: int,
        sort_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Run the kernel on each ``group`` that has items, passing all its binary ``data`` and then each item.

        Both inputs are shuffled together into ``num_partitions`` partitions. Adaptive execution would size them by
        bytes, a poor proxy for the cost of this work. ``int`` group ids are assigned round-robin instead of hashed.
        """
        item = F.struct(*items.drop(GROUP).columns).alias("item")
        rows = items.select(GROUP, F.lit(None).cast("binary").alias("data"), item)
        if data is not None:
            rows = rows.unionByName(
                data.select(GROUP, "data"), allowMissingColumns=True
            )
        repartition = (
            rows.repartitionById
            if rows.schema[GROUP].dataType == IntegerType()
            else rows.repartition
        )
        partitioned = repartition(max(min(num_partitions, MAX_PARTITIONS), 1), GROUP)
        return self.apply_sorted(
            partitioned.sortWithinPartitions(
                GROUP, F.isnull("data"), *(f"item.{col}" for col in sort_cols)
            )
        )

    def apply_in_place(self, items: DataFrame) -> DataFrame:
        """Run the kernel without a shuffle, treating each partition's rows as the items of one group."""
        item = F.struct(*items.columns).alias("item")
        return self.apply_sorted(
            items.select(
                F.lit(0).alias(GROUP), F.lit(None).cast("binary").alias("data"), item
            )
        )

    def apply_sorted(self, rows: DataFrame) -> DataFrame:
        """Run the kernel on ``(group, data, item)`` rows that are already partitioned and sorted for it."""
        spark = rows.sparkSession
        java_kernel = (
            _get_class_loader(spark)
            .loadClass(f"ridecast.{self.name.replace('.', '$')}")
            .newInstance()
        )
        java_kernel.configure(self.settings)
        if self.shared:
            java_kernel.share(spark._jsc.broadcast(self.shared))
        sql = spark._jvm.org.apache.spark.sql
        encoder = sql.Encoders.row(sql.types.StructType.fromDDL(self.schema))
        return DataFrame(rows._jdf.mapPartitions(java_kernel, encoder), spark)


def _get_class_loader(spark: SparkSession) -> JavaObject:
    with _LOADING:
        if spark not in _LOADERS:
            janino = spark._jvm.org.codehaus
            classes = _compile(spark)
            jar = _build_jar(dict(classes))
            spark._jsparkSession.addArtifact(
                jar, f"ridecast-{hashlib.sha256(jar).hexdigest()[:16]}.jar"
            )
            parent_loader = spark._jsparkSession.getClass().getClassLoader()
            _LOADERS[spark] = janino.commons.compiler.util.reflect.ByteArrayClassLoader(
                classes, parent_loader
            )
        return _LOADERS[spark]


def _compile(spark: SparkSession) -> JavaObject:
    """Compile the kernel sources and return a Java map from class file path to bytecode."""
    janino = spark._jvm.org.codehaus
    resource = janino.commons.compiler.util.resource
    files = sorted(
        (
            file
            for file in resources.files(__package__).iterdir()
            if file.name.endswith(".java")
        ),
        key=str,
    )
    sources = spark.sparkContext._gateway.new_array(resource.Resource, len(files))
    for index, file in enumerate(files):
        sources[index] = resource.StringResource(
            file.name, file.read_text(encoding="utf-8")
        )
    compiler = janino.janino.Compiler()
    output = resource.MapResourceCreator()
    compiler.setIClassLoader(
        janino.janino.ClassLoaderIClassLoader(
            spark._jsparkSession.getClass().getClassLoader()
        )
    )
    compiler.setClassFileCreator(output)
    compiler.setDebugSource(True)
    compiler.setDebugLines(True)
    compiler.compile(sources)
    return output.getMap()


def _build_jar(classes: dict[str, bytes]) -> bytes:
    """Build a byte-for-byte reproducible JAR, so the same classes can be added to a session again."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for path in sorted(classes):
            jar.writestr(zipfile.ZipInfo(path), bytes(classes[path]))
    return buffer.getvalue()
