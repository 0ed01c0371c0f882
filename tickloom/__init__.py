"""Market-data ingestion and analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations,
``sources`` reads and writes tables, ``streaming`` updates tables incrementally, ``models`` trains
models on them, and ``plans`` composes these into jobs that take input and output directories.
"""

__version__ = "0.1.0"
