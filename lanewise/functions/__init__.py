"""Column expressions that use only Spark built-in functions and run in the JVM.

Building an expression takes several JVM calls per node. Columns are immutable and independent of
the session, so operators build large static expressions once and memoize them with `cache`.
"""
