"""Python stages of the text operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application.

    Executors then need no installed copy, and what a module keeps in memory, such as the tokens of
    common words, lasts from one task to the next.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        copy = Path(tempfile.mkdtemp(prefix=f"{package.name}-"))
        shutil.copytree(package, copy / "code" / package.name, ignore=shutil.ignore_patterns("__pycache__"))
        context.addPyFile(shutil.make_archive(str(copy / package.name), "zip", copy / "code"))
        _shipped.add(context.applicationId)


def map_batches(df: DataFrame, stage: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """Run ``stage`` over the Arrow batches of every partition.

    Python processes outlive their tasks, so each gives the memory of its batches back at the end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from stage(batches)
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)
