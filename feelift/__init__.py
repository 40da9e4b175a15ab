"""Analysis of delivery-price A/B tests on Spark, from raw sources to the published report."""

from feelift.config import ExperimentConfig
from feelift.plans.tables import ExperimentTables
from feelift.sources.raw import RawSources
from feelift.sources.store import TableStore

__all__ = ["ExperimentConfig", "ExperimentTables", "RawSources", "TableStore"]
