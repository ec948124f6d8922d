"""Data lake layout: the location of each table under one root directory."""

from pyspark.sql import SparkSession

from pricetrail.sources.inputs import SCHEMAS
from pricetrail.sources.marketplace import RESPONSE_SCHEMA
from pricetrail.sources.table import Table
from pricetrail.stores.bronze import BronzeStore
from pricetrail.stores.listings import ListingStore
from pricetrail.stores.runlog import RunLog
from pricetrail.workspace import new_folder


class Lake:
    """The tables shared by the jobs. Materialized models are stored alongside them, under ``silver`` and ``gold``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.landing = f"{self.root}/landing"
        self.bronze = BronzeStore(spark, f"{self.root}/bronze")
        self.listings = ListingStore(spark, f"{self.root}/silver/stg_listing_prices")
        self.tracked = Table(
            spark,
            f"{self.root}/ops/tracked_products",
            schema=SCHEMAS["tracked_products"],
        )
        self.extract_runs = RunLog(spark, f"{self.root}/ops/extract_runs")
        self.fetch_journal = Table(
            spark, f"{self.root}/ops/fetch_journal", schema=RESPONSE_SCHEMA
        )
        self.job_runs = RunLog(spark, f"{self.root}/ops/job_runs")
        self.model_tests = Table(spark, f"{self.root}/ops/model_tests")
        self.audit = Table(spark, f"{self.root}/ops/audit")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake under the shared checkpoint directory."""
        return cls(spark, new_folder(spark, "lake"))
