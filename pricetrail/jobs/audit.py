"""Data quality audit of the raw data and the archived history."""

from pyspark.sql import DataFrame

from pricetrail.operators import checks
from pricetrail.plans.quality import suites
from pricetrail.stores.lake import Lake


def run(lake: Lake, responses: DataFrame, archived: DataFrame) -> bool:
    """Write all check results to ``lake.audit`` and return whether the audit passed. Errors fail it, warnings don't."""
    lake.audit.overwrite(suites.audit(responses, archived))
    return checks.checks_passed(lake.audit.read())
