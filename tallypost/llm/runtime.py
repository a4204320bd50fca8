"""Runtime helpers that ship the operators' code to executors and limit memory and disk usage."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tallypost.llm.words import SLICE_BYTES
from tallypost.scratch import materialize, get_shared_folder
from tallypost.sources.files import HadoopFileSystem

_PACKAGE = __name__.partition(".")[0]
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_lock = threading.Lock()
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers and limit the Arrow batch size.

    Each batch is copied several times off-heap during transfer. An existing session limit is preserved.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        # A batch includes the row that exceeds the limit, so leave headroom for it to fit in one slice.
        spark.conf.set(_BATCH_BYTES, str(SLICE_BYTES * 9 // 10))
    with _lock:
        if spark.sparkContext in _prepared_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
        path = f"{get_shared_folder(spark)}/{_PACKAGE}-{uuid.uuid4().hex}.zip"
        fs = HadoopFileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.absolute(path))
        _prepared_contexts.add(spark.sparkContext)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder and let Spark clean up its upstream shuffle files.

    This limits a multi-step job's peak disk usage to that of its largest step, rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    with _lock:
        previous_value = conf.get(_DROP_SHUFFLE_FILES)
        conf.set(_DROP_SHUFFLE_FILES, "true")
        try:
            # A DataFrame captures this setting at creation, so no other query is affected.
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(_DROP_SHUFFLE_FILES, previous_value)
    return materialize(cleanup_enabled_df)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
