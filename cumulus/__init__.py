"""cumulus: dimensional and fact modelling jobs on Spark DataFrames.

The package builds cumulative dimensions, type-2 slowly changing dimensions,
deduplicated fact tables, activity date lists, maps, bitmaps and compact
monthly metric arrays, together with the data-quality audits that check them.

Layout
------
``functions``  column expressions (quality tiers, minutes parsing, bitmaps)
``operators``  generic ``DataFrame -> DataFrame`` building blocks
``sources``    declared schemas, typed reads, partitioned and versioned tables
``plans``      the concrete jobs over the raw tables, one function per job
``streaming``  Structured Streaming variants of the ingest and merge jobs
"""

__version__ = "0.1.0"
