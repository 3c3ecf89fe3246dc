"""snapreport: weekly snapshot reports on Spark.

Reads a weekly connection snapshot (fact) and an application master (dimension),
reports live connections for a week per application and subscription tier, exports
the report as ordered, run-stamped CSV and delivers the files over HTTP from the
executors. Every job is a DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
