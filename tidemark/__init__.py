"""tidemark: resumable, incremental extraction on Spark.

Layout:

- ``functions``  column expressions for cursors and offsets;
- ``sources``    CSV, Parquet and JDBC reads, and batch sinks;
- ``operators``  record shaping, cursor validation, offsets and chunks;
- ``plans``      global order, the ledger, runs and drains, job definitions, layouts;
- ``streaming``  restartable file streams;
- ``reports``    ready-made jobs over the bundled tables.
"""
