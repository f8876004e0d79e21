"""Column expressions that parse and render PGN text.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
Spark's built-in functions, so the parsing runs inside the JVM, with no Python
worker, in whatever stage the caller places it.
"""
