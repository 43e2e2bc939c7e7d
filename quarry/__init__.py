"""quarry: batch ETL and summary analytics as Spark jobs.

Readers return DataFrames, operators extend one lazy plan, and sinks start the
job. The jobs under :mod:`quarry.plans` land raw exports, pages and API payloads,
clean them and publish detail tables with their summaries.
"""

__version__ = "0.1.0"
