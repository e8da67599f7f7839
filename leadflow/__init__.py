"""Lead-funnel analytics on Spark.

Turns CRM tables (leads, status audit, interaction log, tasks, notes, tags,
applications, conversion forms, staff, branches) into per-lead marts and daily
reports using the DataFrame API only: no Python UDFs in the hot path and no
data pulled through the Spark driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
