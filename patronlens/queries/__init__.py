"""Built-in queries and jobs over a warehouse directory, with one sub-package per subject area.

Each is a function that takes ``(spark, data_dir)`` plus keyword parameters and returns a DataFrame. Jobs that write
tables take ``output``, a warehouse directory that defaults to scratch space. The ``.sql`` file named after a query
defines the same result in plain SQL; see :mod:`patronlens.queries.statements`.
"""
