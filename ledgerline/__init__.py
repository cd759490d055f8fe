"""ledgerline: batch ELT and data-quality operators for a wealth-management book on Spark.

The package lands CRM and market exports as text, types and flags them without dropping
bad rows, picks one survivor per client, densifies daily rate series, values holdings in
CAD, and runs a declarative check suite whose results are kept as history. Seeded defect
injection proves that the checks catch what they should.

Layout:
  functions  column expressions (trim, safe parsing, flags, digests)
  operators  DataFrame -> DataFrame building blocks (dedupe, series, joins, sampling, defects)
  sources    readers and writers (CSV, JSON feed, catalog tables, snapshots)
  plans      warehouse models, checks, suite runner, history analytics, marts
  streaming  Structured Streaming versions of valuation, feed ingest and check counts
  jobs       one function per named job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
