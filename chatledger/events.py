"""Normalized view of an export, used as the input to most analyses."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.months import ALL_MONTHS, Months
from chatledger.plans import directory, normalize, revenue
from chatledger.plans.normalize import COLLECTIONS, COVERAGE, Coverage
from chatledger.sources.export import Export


class Events:
    """An export's tables normalized to the Complete edition schemas, computed lazily and not persisted."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        coverage: Coverage = COVERAGE,
        months: Months = ALL_MONTHS,
    ) -> None:
        self.export = Export(spark, folder)
        self.coverage = coverage
        self.months = months

    def during(self, months: Months) -> "Events":
        """Return the export's events in the given months. The range filter is pushed down to the scans."""
        return Events(self.export.spark, self.export.folder, self.coverage, months)

    @cached_property
    def raws(self) -> dict[str, DataFrame]:
        """The four raw event collections, keyed by name."""
        return {
            name: self._read(collection.raw_table)
            for name, collection in COLLECTIONS.items()
        }

    @cached_property
    def chats(self) -> DataFrame:
        """Chats that passed validation."""
        return normalize.normalize_chats(
            self._read("raw_chats"), self.coverage
        ).accepted

    @cached_property
    def superchats(self) -> DataFrame:
        """Paid messages that passed validation."""
        raw_df = self._read("raw_superchats")
        return normalize.normalize_superchats(raw_df, self.coverage).accepted

    @cached_property
    def payments(self) -> DataFrame:
        """Valid paid messages with their amounts converted to yen."""
        return revenue.with_yen(self.superchats, self.export.read("exchange_rates"))

    @cached_property
    def bans(self) -> DataFrame:
        """The ban log."""
        return normalize.normalize_bans(self._read("raw_bans")).accepted

    @cached_property
    def deletions(self) -> DataFrame:
        """The deletion log."""
        return normalize.normalize_deletions(self._read("raw_deletions")).accepted

    @cached_property
    def channels(self) -> DataFrame:
        """The channel index."""
        return directory.build_channel_index(self.export.read("raw_channels"))

    def _read(self, table_name: str) -> DataFrame:
        raw_df = self.export.read(table_name)
        return (
            raw_df
            if self.months == ALL_MONTHS
            else raw_df.filter(self.months.has_instant(F.col("timestamp")))
        )
