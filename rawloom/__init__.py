"""rawloom: load spreadsheet workbooks and external tables into auditable raw tables with Spark.

The package is a set of ``DataFrame -> DataFrame`` operators plus the jobs built from them:

* ``rawloom.sources``   -- catalog tables, workbook decoding (``mapInArrow``), landing listings
* ``rawloom.functions`` -- column expressions: text rendering, missing tokens, row hashes, names
* ``rawloom.operators`` -- load strategies, control-table operators, sheet cleaning, audits
* ``rawloom.plans``     -- whole jobs: ingest, publish, backfill, replay, and table-level reports
* ``rawloom.streaming`` -- Structured Streaming variants of the landing scan and batch merge
"""

__version__ = "0.1.0"
