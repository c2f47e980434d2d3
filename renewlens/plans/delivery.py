"""One delivery of billing logs and the tables derived from it.

Derived tables are stored in a :class:`~renewlens.sources.TableStore`
dedicated to the delivery's input files, so every job of a run reads the
same stored merged log and clean table instead of recomputing them, and a
changed input file leads to fresh tables.

The late corrections are merged into the same clean table, as its next
version. Each version carries a note of the logs it holds: reports over the
main and second log read the newest version of these two, reports over the
corrected table the one that also holds the late log. Tables derived from a
clean table note its version, so both kinds keep their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from renewlens.operators import audit, cleaning, profiles
from renewlens.schema import CLEAN_COLUMNS
from renewlens.settings import DEFAULTS, Settings
from renewlens.sources import LogPaths, TableStore, read_late_log, read_log
from renewlens.sources.store import Bucketing, HadoopFiles

MERGED = "merged_log"
CLEAN = "clean_transactions"
SEGMENTS = "user_segments"
FEATURES = "customer_features"
QUARANTINE = "quarantined_rows"
PAYER_SKETCHES = "monthly_payer_sketches"


def clean_layout(spark: SparkSession, settings: Settings = DEFAULTS) -> Bucketing:
    """Layout of stored clean tables: bucketed by user, sorted by user and day.

    Every per-user report then reads the table already partitioned by user
    and skips the shuffle. The bucket count defaults to the session's
    shuffle partitions.
    """
    buckets = settings.clean_table_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return Bucketing(buckets, ("msno",), ("msno", "tran_date"))


def made_from(clean_version: int) -> str:
    """Note of tables derived from a version of the clean table."""
    return f"clean version {clean_version}"


class Delivery:
    """The main and second logs of a folder, with their stored derived tables."""

    def __init__(self, spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS,
                 root: str | None = None):
        self.spark = spark
        self.paths = LogPaths.in_folder(source_dir)
        self.settings = settings
        self._root = root

    @cached_property
    def store(self) -> TableStore:
        return TableStore.for_inputs(self.spark, [self.paths.main, self.paths.second], self._root, self.settings)

    # -- raw inputs ---------------------------------------------------------

    def raw_logs(self) -> list[DataFrame]:
        return [read_log(self.spark, self.paths.main), read_log(self.spark, self.paths.second)]

    def late_log(self) -> DataFrame:
        return read_late_log(self.spark, self.paths.late)

    # -- stored tables ------------------------------------------------------

    def write_merged(self) -> DataFrame:
        return self.store.write(audit.merge_logs(*self.raw_logs()), MERGED)

    def merged(self) -> DataFrame:
        return self.store.read_or_build(MERGED, lambda: audit.merge_logs(*self.raw_logs()))

    def clean_layout(self) -> Bucketing:
        return clean_layout(self.spark, self.settings)

    def _build_clean(self) -> DataFrame:
        """Made from the raw logs: repeats cannot win a day, so the merged log need not be shuffled and stored first."""
        return cleaning.stored_clean_from_merged(reduce(DataFrame.unionByName, self.raw_logs()), self.settings)

    def write_clean(self) -> DataFrame:
        return self.store.write(self._build_clean(), CLEAN, bucketing=self.clean_layout())

    def clean_version(self) -> int:
        """Version of the clean table of the main and second log, built if there is none."""
        version = self.store.latest_version(CLEAN, note="")
        if version is None:
            self.write_clean()
            version = self.store.latest_version(CLEAN, note="")
        return version

    def corrected_version(self) -> int:
        """Version of the clean table that also holds the late log, merged and stored if there is none.

        The merge starts from the two-log version and is noted with that version
        and the late log's state, so the same corrections are applied once, and a
        changed late log or a rebuilt clean table leads to a new merge.
        """
        base = self.clean_version()
        note = f"clean version {base} and {HadoopFiles(self.spark).signature(self.paths.late)}"
        version = self.store.latest_version(CLEAN, note)
        if version is None:
            merged = cleaning.merge_corrections(self.store.read(CLEAN, base), self.late_log(), self.settings)
            with cleaning.co_partition_on_user(self.spark):
                self.store.write(merged, CLEAN, bucketing=self.clean_layout(), note=note)
            version = self.store.latest_version(CLEAN, note)
        return version

    def clean_at(self, version: int) -> DataFrame:
        return self.store.read(CLEAN, version).select(*CLEAN_COLUMNS)

    def stored_clean(self) -> DataFrame:
        """The clean table of the main and second log, including the expiry as billed."""
        return self.store.read(CLEAN, self.clean_version())

    def clean(self) -> DataFrame:
        return self.clean_at(self.clean_version())

    def corrected_clean(self) -> DataFrame:
        return self.clean_at(self.corrected_version())

    def latest_clean(self) -> DataFrame:
        """The clean table as last stored, with the corrections once they are merged."""
        return self.clean_at(self.store.latest_version(CLEAN) or self.clean_version())

    def derived(self, name: str, clean_version: int, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table ``name`` made from one version of the clean table, built if there is none."""
        return self.store.read_or_build(name, build, note=made_from(clean_version))

    def segments(self) -> DataFrame:
        return self.derived(
            SEGMENTS, self.clean_version(), lambda: profiles.user_segments(self.clean(), self.settings)
        )

    def features(self) -> DataFrame:
        return self.derived(FEATURES, self.clean_version(), lambda: profiles.customer_features(self.clean()))
