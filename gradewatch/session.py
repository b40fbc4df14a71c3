"""Spark session utilities for shared storage, size limits and concurrent actions."""

import gc
import io
import tempfile
import threading
import time
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradewatch.sources import files

# Config keys that limit the rows sorted per task, the size of broadcast tables and forests,
# and the input size of a micro-batch. None of them affects results.
TASK_ROWS = "spark.gradewatch.taskRows"
BROADCAST_BYTES = "spark.gradewatch.broadcastBytes"
BROADCAST_TREE_NODES = "spark.gradewatch.broadcastTreeNodes"
STREAM_BATCH_BYTES = "spark.gradewatch.streamBatchBytes"
_DEFAULT_LIMITS = {
    TASK_ROWS: 100_000,
    BROADCAST_BYTES: 64 << 20,
    BROADCAST_TREE_NODES: 8_000_000,
    STREAM_BATCH_BYTES: 256 << 30,
}

_MAX_CONCURRENT_ACTIONS = 8
_PACKAGE_ARCHIVE = "gradewatch.zip"
_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults. Jobs also run on any other session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("gradewatch").config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return a size limit from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


def get_max_values_per_task(spark: SparkSession) -> int:
    """Return the maximum number of scalars or compactly encoded rows a task holds in memory."""
    return 10 * get_size_limit(spark, TASK_ROWS)


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gradewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/gradewatch-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless the job already includes its archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_PACKAGE_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = f"{new_scratch_path(spark)}/{_PACKAGE_ARCHIVE}"
        files.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def broadcasted(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size, and destroy the broadcast variable on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def reclaim_memory(spark: SparkSession) -> None:
    """Trigger garbage collection to clean up unused broadcasts and shuffles and free JVM memory.

    Spark only detects that they are unused during GC, which it triggers itself just every 30
    minutes. A job with several heavy steps would otherwise retain them all until it finishes.
    """
    sc = spark.sparkContext
    deadline = time.monotonic() + 5
    gc.collect()
    # Py4J notifies the JVM of released objects from a thread that polls once per second.
    finalizer_queue = getattr(sc._gateway._gateway_client, "finalizer_deque", ())
    while finalizer_queue and time.monotonic() < deadline:
        time.sleep(0.05)
    sc._jvm.System.gc()
    with suppress(Py4JError):
        _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> str:
    """Release memory freed by the JIT compiler and threads to the OS. Not all JVMs support this."""
    jvm = spark.sparkContext._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # Py4J cannot access the concrete class of ``mbean_server``, so call it through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServerConnection").getMethods()
    return next(method for method in methods if method.getName() == "invoke").invoke(
        mbean_server, args
    )


def create_small_df(
    spark: SparkSession, rows: list[dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
