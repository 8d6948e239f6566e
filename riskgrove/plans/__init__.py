"""End-to-end jobs over the service's tables.

Each subpackage has a ``queries`` module whose public functions take ``(spark, data_dir)`` and
return a DataFrame. Queries that also write output take an ``output_dir``, which defaults to a
new directory in the shared scratch space. A ``.sql`` file next to a query holds an equivalent
reference query in DuckDB SQL, and the tests compare the two results.
"""
