"""velovault: a Spark-native bike-share warehouse.

The library turns landed trip CSV rows and polled bike-share feed documents
into a Data Vault (hubs, links, satellites) and a star schema (dimensions and
a trip fact), with data-quality checks, feed and availability reports, weather
enrichment and Structured Streaming ingestion. Everything is expressed as
DataFrame transformations so Catalyst plans it and the work scales with the
cluster.

Layout:

- ``functions``  column expressions (hash keys, lenient and strict parsing, geo)
- ``sources``    readers for landing tables, CSV files, zip archives, feed folders
- ``operators``  reusable DataFrame -> DataFrame building blocks
- ``sinks``      versioned Parquet tables, partitioned document folders, CSV
- ``plans``      the bike-share models and reports assembled from operators
- ``streaming``  Structured Streaming versions of the ingestion jobs
- ``jobs``       one entry point per job, each taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
