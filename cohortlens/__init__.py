"""Mobile attribution and cohort analytics on Spark.

Reports over ad-touch, attribution and conversion logs (acquisition funnels,
assisted installs, re-engagement value, daily/weekly/monthly active users,
retention and cohort lifetime value), written as DataFrame functions that use
built-in Spark operators only, plus jobs that store results as typed,
refreshable datasets.
"""

from cohortlens.plans.params import ReportParams
from cohortlens.sources.tables import TableSet

__all__ = ["ReportParams", "TableSet"]
