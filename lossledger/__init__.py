"""lossledger: Spark-native analytics for agricultural disaster-loss reports.

The package cleans hand-typed loss workbooks, attaches municipality codes,
routes invalid rows to a quarantine, loads inbox files exactly once, and
answers the event, top-loss, farmer-impact and map-summary questions asked of
the clean tables.  Every job is a composition of DataFrame operations so that
Catalyst plans it and the work scales with the cluster.

Layout:
  functions/  column expressions (name, code, number and date cleaning)
  operators/  DataFrame -> DataFrame building blocks and analytics
  sources/    table, CSV-inbox, GeoJSON and workbook readers
  plans/      runnable jobs taking (spark, tables_dir) plus their SQL checks
  streaming/  Structured Streaming jobs over the loss inbox
"""

__version__ = "0.1.0"
