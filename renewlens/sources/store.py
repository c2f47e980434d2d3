"""Versioned table store on the cluster's shared storage.

Every stored table lives under ``<root>/<name>/v=<n>/`` as Parquet. A write
always goes to a new version directory, and Spark's commit protocol marks a
finished version with ``_SUCCESS``; readers take the highest finished
version. So a job that stops half way leaves the previous version readable,
a rerun simply writes again, and a job may read a table and store its
replacement in the same run (which a plain overwrite of the read path would
forbid). Versions are kept; pruning old ones is left to the storage's own
retention policy.

The root comes from the session's ``spark.checkpoint.dir`` -- the shared
folder the cluster names for checkpoints -- so that executors and a
restarted driver all see the same files.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="
_BUCKET_MARKER = "_BUCKETING"


@dataclass(frozen=True)
class Bucketing:
    """Hash-bucket layout of a stored table: ``buckets`` files per key hash, sorted within."""

    buckets: int
    by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()

# Finished versions never change, so the DataFrame reading one can be reused
# by every later job of the same session (no new listing or footer reads).
_READS: dict[tuple[str, str], DataFrame] = {}


STORAGE_ROOT_CONF = "renewlens.storage.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` if none is set yet.

    Only a session on a local master gets a scratch folder when nothing is
    configured; executors on other machines would not see one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and (context.master == "local" or context.master.startswith("local[")):
            folder = tempfile.mkdtemp(prefix="renewlens-")
        if not folder:
            raise RuntimeError("no shared storage configured: set spark.checkpoint.dir to a folder all executors see")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables.

    The session setting ``renewlens.storage.root`` when given (for example a
    sub-folder per environment), else ``spark.checkpoint.dir``, else the
    session's checkpoint folder.
    """
    root = spark.conf.get(STORAGE_ROOT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    return (root or checkpoint_dir(spark)).rstrip("/")


#: Part of every store's key; raise it when stored tables change their columns, meaning or layout.
LAYOUT_VERSION = 2


class HadoopFiles:
    """Minimal access to the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def write_text(self, p: str, text: str) -> None:
        out = self._fs(p).create(self._path(p), True)
        out.write(bytearray(text.encode()))
        out.close()

    def read_text(self, p: str) -> str | None:
        if not self.exists(p):
            return None
        stream = self._fs(p).open(self._path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))]

    def signature(self, p: str) -> tuple[str, int, int, int]:
        """Path, bytes, number of files and time of change of a file or folder, in two calls however many files it has."""
        fs, path = self._fs(p), self._path(p)
        status, content = fs.getFileStatus(path), fs.getContentSummary(path)
        return status.getPath().toString(), content.getLength(), content.getFileCount(), status.getModificationTime()


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = HadoopFiles(spark)

    @classmethod
    def for_inputs(cls, spark: SparkSession, inputs: Iterable[str], root: str | None = None,
                   parameters: object = None) -> "TableStore":
        """Store dedicated to one set of inputs and the ``parameters`` that its tables are built with.

        Its folder is named by a digest of these, of the inputs' sizes and times
        of change and of the layout version, so tables of different deliveries or
        parameters never mix and a replaced input leads to a fresh build.
        """
        fs = HadoopFiles(spark)
        key = repr((LAYOUT_VERSION, parameters, [fs.signature(path) for path in inputs]))
        return cls(spark, f"{root or storage_root(spark)}/sources/{hashlib.sha256(key.encode()).hexdigest()[:16]}")

    @classmethod
    def for_stream(cls, spark: SparkSession, inputs: Iterable[str]) -> "TableStore":
        """Store of a stream over input folders: the same one whatever files arrive, so a restart resumes."""
        key = repr((LAYOUT_VERSION, sorted(inputs)))
        return cls(spark, f"{storage_root(spark)}/streams/{hashlib.sha256(key.encode()).hexdigest()[:16]}")

    def _note_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/_note-{version:06d}"

    def note(self, name: str, version: int) -> str:
        """What :meth:`write` was told that a version is made from; empty if nothing."""
        return self._fs.read_text(self._note_path(name, version)) or ""

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{_VERSION_PREFIX}{version:06d}"

    def _versions(self, name: str) -> list[int]:
        out = []
        for child in self._fs.children(f"{self.root}/{name}"):
            if child.startswith(_VERSION_PREFIX):
                try:
                    out.append(int(child[len(_VERSION_PREFIX):]))
                except ValueError:
                    continue
        return sorted(out)

    def is_complete(self, name: str, version: int) -> bool:
        return self._fs.exists(self.path(name, version) + "/_SUCCESS")

    def finished_versions(self, name: str, after: int = 0, upto: int | None = None) -> list[int]:
        """Versions of ``name`` whose write finished, oldest first; only those in the range are looked at."""
        return [v for v in self._versions(name) if after < v and (upto is None or v <= upto) and self.is_complete(name, v)]

    def latest_version(self, name: str, note: str | None = None, upto: int | None = None) -> int | None:
        """Newest finished version of ``name`` up to ``upto``, of those with this ``note`` if one is given."""
        newest_first = (v for v in reversed(self._versions(name)) if upto is None or v <= upto)
        return next(
            (v for v in newest_first if self.is_complete(name, v) and note in (None, self.note(name, v))), None
        )

    def has(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        v = self.latest_version(name) if version is None else version
        if v is None:
            raise FileNotFoundError(f"table {name!r} has no finished version under {self.root}")
        key = (self.spark.sparkContext.applicationId, self.path(name, v))
        if key not in _READS:
            _READS[key] = self._load(key[1])
        return _READS[key]

    def _table_name(self, path: str) -> str:
        digest = hashlib.sha256(path.encode()).hexdigest()[:12]
        return "renewlens_" + re.sub(r"[^0-9a-zA-Z_]", "_", path.rsplit("/", 2)[-2]) + "_" + digest

    def _load(self, path: str) -> DataFrame:
        """Read a finished version; a bucketed one through a catalog table over its files.

        The bucket layout is recorded next to the files, so any session can
        register the same files as a bucketed table and let per-key
        aggregates and joins skip the shuffle.
        """
        marker = self._fs.read_text(f"{path}/{_BUCKET_MARKER}")
        if marker is None:
            return self.spark.read.parquet(path)
        spec = json.loads(marker)
        table = self._table_name(path)
        if not self.spark.catalog.tableExists(table):
            schema = self.spark.read.parquet(path).schema
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            sort = f" SORTED BY ({', '.join(spec['sort_by'])})" if spec["sort_by"] else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
                f"CLUSTERED BY ({', '.join(spec['by'])}){sort} INTO {spec['buckets']} BUCKETS "
                f"LOCATION '{path}'"
            )
        return self.spark.table(table)

    def write(self, df: DataFrame, name: str, version: int | None = None,
              partition_by: tuple[str, ...] = (), bucketing: Bucketing | None = None, note: str = "") -> DataFrame:
        """Store ``df`` as a new version (or as the given version) and read it back.

        ``note`` says what the version is made from, where a table has versions
        of several kinds. It is written first, so no finished version lacks it.

        Writing an explicit version that is already finished is a no-op, which
        makes replays of the same step (for example a streaming micro-batch
        with the same id) idempotent. With ``bucketing`` the files are
        hash-bucketed (and sorted) by key, and the layout is recorded.
        """
        if version is None:
            existing = self._versions(name)
            version = (existing[-1] + 1) if existing else 1
        elif self.is_complete(name, version):
            return self.read(name, version)
        path = self.path(name, version)
        if note or self._fs.exists(self._note_path(name, version)):
            self._fs.write_text(self._note_path(name, version), note)
        if bucketing is not None:
            # Hash partitioning by the bucket key into as many partitions as
            # buckets puts each bucket in one task, so every bucket is one
            # file instead of one per writing task.
            df = df.repartition(bucketing.buckets, *bucketing.by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucketing is None:
            writer.parquet(path)
            return self.read(name, version)
        writer = writer.format("parquet").option("path", path).bucketBy(bucketing.buckets, *bucketing.by)
        if bucketing.sort_by:
            writer = writer.sortBy(*bucketing.sort_by)
        table = self._table_name(path)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        writer.saveAsTable(table)
        spec = {"buckets": bucketing.buckets, "by": list(bucketing.by), "sort_by": list(bucketing.sort_by)}
        self._fs.write_text(f"{path}/{_BUCKET_MARKER}", json.dumps(spec))
        return self.read(name, version)

    def read_or_build(self, name: str, build: Callable[[], DataFrame], note: str = "") -> DataFrame:
        """The newest finished version with this ``note``, else build and store it."""
        version = self.latest_version(name, note)
        return self.write(build(), name, note=note) if version is None else self.read(name, version)
