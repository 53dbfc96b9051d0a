"""parcelframe: property-listing ingest, refresh and market analytics on Spark.

The package is a set of ``DataFrame -> DataFrame`` building blocks
(``functions``, ``operators``), readers and writers (``sources``), batch jobs
and report queries composed from them (``plans``) and Structured Streaming
jobs (``streaming``).  Every job takes its input locations as arguments.
"""

__version__ = "0.1.0"
