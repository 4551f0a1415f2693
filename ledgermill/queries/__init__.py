"""Predefined queries that run the operators and jobs.

Each public function takes ``(spark, data_dir)``, reads the input tables from that directory and
returns a DataFrame. Queries that write data use a temporary warehouse. Where a result can be
expressed in SQL, ``sql/<name>.sql`` provides a DuckDB reference query as an independent check.
"""
