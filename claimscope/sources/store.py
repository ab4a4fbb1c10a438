"""Versioned Parquet tables under one root folder.

Plain Parquet has no truncate, atomic replace or history, which the audit needs
for reloads, report refreshes and restores. A ``TableStore`` adds just that:

* every table lives in ``<root>/<name>/``; each full replacement writes a new
  version folder ``v000001``, ``v000002`` ... and only then a small metadata file
  ``_meta/v000001.json``. Readers take the newest metadata file, so they never
  see a half-written table, and older versions stay readable;
* appends add partitions ``load_id=<id>`` to the current version with dynamic
  partition overwrite, so writing the same load id twice replaces rather than
  duplicates its rows - this is what makes file loads restart-safe;
* a version can reference read-only external Parquet folders (``base``), so a
  raw table can start from existing data without copying it.

The metadata is written through the Hadoop ``FileSystem`` of the session, so the
root can be any shared URI the cluster can reach (HDFS, object stores, NFS).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOAD_ID = "load_id"


class TableStore:
    """Parquet tables with versions, idempotent appends and atomic replacement."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- file-system helpers -------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _list(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._Path(path)))

    def _write_text(self, path: str, text: str) -> None:
        tmp = path + ".tmp"
        out = self._fs.create(self._Path(tmp), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        self._fs.rename(self._Path(tmp), self._Path(path))

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark._jvm.java.io.BufferedReader(
            self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    # -- metadata ------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        metas = self._list(f"{self.table_path(name)}/_meta")
        return [int(m[1:7]) for m in metas if m.startswith("v") and m.endswith(".json")]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def _meta(self, name: str, version: int | None = None) -> dict:
        versions = self.versions(name)
        if not versions:
            raise KeyError(f"table {name!r} does not exist under {self.root}")
        v = versions[-1] if version is None else version
        meta = json.loads(self._read_text(f"{self.table_path(name)}/_meta/v{v:06d}.json"))
        meta["version"] = v
        return meta

    def _data_dir(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/v{version:06d}"

    def _commit(self, name: str, version: int, schema: StructType, base: list[str]) -> None:
        meta = {"schema": schema.json(), "base": list(base)}
        self._write_text(f"{self.table_path(name)}/_meta/v{version:06d}.json", json.dumps(meta))

    # -- reads ---------------------------------------------------------------
    def schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self._meta(name)["schema"]))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table's rows at its current (or a given) version."""
        meta = self._meta(name, version)
        schema = StructType.fromJson(json.loads(meta["schema"]))
        parts = [self.spark.read.schema(schema).parquet(p) for p in meta["base"]]
        data_dir = self._data_dir(name, meta["version"])
        if any(n.startswith(f"{LOAD_ID}=") for n in self._list(data_dir)):
            own = self.spark.read.parquet(data_dir).drop(LOAD_ID)
            parts.append(own.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                     for f in schema.fields]))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def load_ids(self, name: str) -> list[str]:
        """Load ids appended to the current version."""
        meta = self._meta(name)
        prefix = f"{LOAD_ID}="
        return [n[len(prefix):] for n in self._list(self._data_dir(name, meta["version"]))
                if n.startswith(prefix)]

    # -- writes --------------------------------------------------------------
    def create_external(self, name: str, path: str, schema: StructType) -> int:
        """New version that reads an existing Parquet folder in place, without copying."""
        version = (self.versions(name) or [0])[-1] + 1
        self._commit(name, version, schema, [path])
        return version

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Write ``df`` as a new version; readers switch only when it is complete.

        ``partition_by`` stores the rows in folders by those columns, so filters
        on them prune whole folders when the table is read.
        """
        version = (self.versions(name) or [0])[-1] + 1
        rows = df.withColumn(LOAD_ID, F.lit("full"))
        if partition_by:
            # Adaptive rebalancing: about one file per folder, with skewed folders split.
            rows = rows.hint("rebalance", *partition_by)
        rows.write.mode("overwrite").partitionBy(LOAD_ID, *partition_by).parquet(
            self._data_dir(name, version))
        self._commit(name, version, df.schema, [])
        return version

    def truncate(self, name: str) -> int:
        """New empty version with the same schema; earlier versions stay readable."""
        schema = self.schema(name)
        version = self.versions(name)[-1] + 1
        self._commit(name, version, schema, [])
        return version

    def append(self, name: str, df: DataFrame, load_id_col: str | None = None,
               load_id: str | None = None) -> None:
        """Add rows to the current version, one partition per load id.

        Rows are tagged by ``load_id_col`` (a column of ``df``, dropped from the
        stored schema) or by one fixed ``load_id``. Writing a load id that is
        already present replaces its rows, so a retried load does not duplicate.
        The table is created on first append.
        """
        if (load_id_col is None) == (load_id is None):
            raise ValueError("give exactly one of load_id_col and load_id")
        data = df.drop(load_id_col) if load_id_col else df
        if not self.exists(name):
            self._commit(name, 1, data.schema, [])
        meta = self._meta(name)
        tagged = (df.withColumnRenamed(load_id_col, LOAD_ID) if load_id_col
                  else df.withColumn(LOAD_ID, F.lit(load_id)))
        expected = StructType.fromJson(json.loads(meta["schema"])).fieldNames()
        (tagged.select(*expected, LOAD_ID)
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(LOAD_ID).parquet(self._data_dir(name, meta["version"])))

