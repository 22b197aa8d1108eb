"""Row-level rules as Spark SQL expression strings, for ``selectExpr``, ``where`` and ``F.expr``.

Feature tables are wide. Parsing one string per column builds their query plans with far fewer JVM round
trips than chained ``Column`` calls, and the same expressions work in batch and streaming jobs.
"""
