"""Spark session defaults, shared scratch storage for intermediate results, and concurrent job execution."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainmart.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings don't affect results. Those in STARTUP_CONF can't be changed after the session starts.
STARTUP_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
DEFAULT_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
}

# Directories written by `materialize` during the innermost active `materialize_result` call.
_intermediate_dirs: ContextVar[list[Folder]] = ContextVar("steps")

log = logging.getLogger(__name__)


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with `conf`. `DEFAULT_SQL_CONF` fills in keys that neither `conf` nor the cluster sets."""
    builder = SparkSession.builder.appName("chainmart").config(
        map={**STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SQL_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def release_freed_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the operating system.

    Compiling code for many different jobs allocates temporary off-heap memory. The C allocator retains it afterwards,
    so a long sequence of jobs accumulates hundreds of unused MB that count against the container's memory limit.
    Equivalent to ``jcmd <pid> System.trim_native_heap``, and a no-op on a JVM without that command.
    """
    jvm = spark._jvm

    def to_java_array(element_type: JavaClass, *values: Any) -> JavaObject:
        java_array = spark.sparkContext._gateway.new_array(element_type, len(values))
        for index, value in enumerate(values):
            java_array[index] = value
        return java_array

    try:
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        mbean_name = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        # The class of `mbean_server` isn't exported, so look up the method on its public interface.
        arg_types = (
            "javax.management.ObjectName",
            "java.lang.String",
            "[Ljava.lang.Object;",
            "[Ljava.lang.String;",
        )
        signature = to_java_array(jvm.Class, *map(jvm.Class.forName, arg_types))
        invoke_method = jvm.Class.forName("javax.management.MBeanServer").getMethod(
            "invoke", signature
        )
        invoke_method.invoke(
            mbean_server,
            to_java_array(jvm.Object, mbean_name, "systemTrimNativeHeap", None, None),
        )
    except (Py4JError, PySparkException) as error:
        log.info("This JVM can't release freed memory: %s", error)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chainmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path under the shared checkpoint directory."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it recursively when the context exits."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        Folder(spark, path).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back to truncate their lineage.

    The copy survives executor loss and is deleted when the application exits. It is stored as Parquet, so downstream
    steps get column pruning and accurate size statistics for join planning.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    materialized_df = _materialize_to(rows, path)
    folder = Folder(rows.sparkSession, path)
    folder.remove_at_exit()
    _intermediate_dirs.get([]).append(folder)
    return materialized_df


def materialize_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job`, then delete its materialized intermediates, even on failure."""
    intermediate_dirs: list[Folder] = []

    def run_with_tracking() -> DataFrame:
        _intermediate_dirs.set(intermediate_dirs)
        return job()

    try:
        return materialize(copy_context().run(run_with_tracking))
    finally:
        for folder in intermediate_dirs:
            folder.remove()


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the context exits. Use for repeated steps in long-running jobs."""
    with scratch_folder(rows.sparkSession, "step") as path:
        yield _materialize_to(rows, path)


def _materialize_to(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Read `materialize` results that share a schema in a single scan, which is cheaper to plan than a union."""
    files = [file for df in dfs for file in df.inputFiles()]
    parent_dirs = sorted({unquote(file).rpartition("/")[0] for file in files})
    return dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*parent_dirs)


def create_summary_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small job summary DataFrame. Passing the rows as Arrow avoids starting Python workers to read them."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.fieldNames())
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def submit(
    spark: SparkSession,
    pool: ThreadPoolExecutor,
    job: Callable[..., Result],
    *args: Any,
) -> Future[Result]:
    """Submit `job` to the pool with the caller's job group and tags, so that it can be cancelled with the caller."""
    return pool.submit(inheritable_thread_target(spark)(job), *args)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark job concurrently for each of a few items, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [submit(spark, pool, job, item) for item in items]
    return [future.result() for future in futures]
