"""logsift: application log parsing, interval reports and log analytics on PySpark.

The four report tasks live in `logsift.plans.reports`; ready-to-run jobs over a
folder of landed tables live in `logsift.jobs`.
"""

__version__ = "0.1.0"
