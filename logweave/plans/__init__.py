"""Named jobs over a folder of landing tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables it
needs from ``folder`` and returns its result lazily; nothing is collected.
"""
