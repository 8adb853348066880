"""classpulse: product-usage analytics for an education publisher, on Spark.

The library turns raw client event logs and change logs copied from business
databases into clean fact tables, summaries and daily reports. Every operator
is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole chain.

Subpackages
-----------
sources    typed reads of raw tables, log lines and change logs; sinks
functions  column helpers (client strings, addresses, labels, "latest" values)
operators  the table-to-table computations (events, sessions, reports, ...)
plans      ready-made jobs over a folder of raw tables, one per report
streaming  the event cleaning and launch counting as Structured Streaming jobs
"""

from classpulse.config import RunSettings

__all__ = ["RunSettings"]
