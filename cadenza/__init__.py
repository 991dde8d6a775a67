"""cadenza: a Spark-native music-catalog pipeline and hybrid recommender.

Landed API payloads are cleaned into typed silver tables, modelled into a gold
star schema, checked against data contracts and quality tests, and turned into
a content + collaborative recommender that answers many requests in one job.

Layout:

* ``sources``   – readers and writers for landed records, tables and models
* ``functions`` – column expressions (date parsing, genre rules, scaling)
* ``operators`` – DataFrame -> DataFrame building blocks
* ``plans``     – whole jobs that compose operators, gate and write
* ``streaming`` – the same jobs driven incrementally by Structured Streaming
* ``jobs``      – one function per named query, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
