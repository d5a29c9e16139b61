"""Built-in queries over a directory of input tables (see ``sources.tables``).

Each query is a function ``(spark, sf_dir) -> DataFrame``, where ``sf_dir`` is that directory. Queries
that write files or maintain a stored table use scratch space, which lasts until the application ends;
use ``keyweave.jobs`` and ``keyweave.incremental`` to write to persistent locations.

If a query can be expressed in SQL, a constant next to the function holds the reference SQL in DuckDB's
dialect. The tests compare the two results.
"""
