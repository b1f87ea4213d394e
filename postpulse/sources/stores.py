"""A container for passing a deployment's data stores to jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from postpulse.settings import DEFAULTS, Settings
from postpulse.sources.lake import Lake
from postpulse.sources.quarantine import Quarantine
from postpulse.sources.search_index import FolderIndex, SearchIndex
from postpulse.sources.warehouse import FactTable, Marts, MartStore


@dataclass(frozen=True)
class Stores:
    """A deployment's data stores. Each can have its own location and is created on first write."""

    lake: Lake
    facts: FactTable
    marts: MartStore
    index: SearchIndex
    quarantine: Quarantine

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> "Stores":
        """Configure all stores under ``root``, with facts and marts in ``namespace`` if given."""
        return cls(
            lake=Lake(spark, f"{root}/lake"),
            facts=FactTable(spark, f"{root}/facts", settings.lake_zone, namespace),
            marts=Marts(spark, f"{root}/marts", namespace),
            index=FolderIndex(spark, f"{root}/index"),
            quarantine=Quarantine(spark, f"{root}/quarantine"),
        )
