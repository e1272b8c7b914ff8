"""agrolake: a lakehouse of daily market prices on Apache Spark.

The library takes raw price files, database tables and web-service answers
through bronze (as landed), silver (typed) and gold (star schema, features)
layers. Every operator is a DataFrame-to-DataFrame function or a small job
that writes a table; Spark plans and distributes all of the work.
"""

__version__ = "0.1.0"
