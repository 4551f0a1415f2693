"""Bank statement ingestion and spending analytics on Apache Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame transformations),
``sources`` (readers and persisted tables), ``plans`` (restartable batch jobs), ``streaming`` (their
incremental versions), ``models`` (machine learning jobs) and ``queries`` (predefined queries over a
directory of input tables).
"""
