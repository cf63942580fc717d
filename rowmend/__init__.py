"""Profile, score and repair large tables with Spark.

``functions``  column expressions: rounding, label normalization, row keys
``operators``  schema-agnostic DataFrame checks and repairs
``scaling``    skew-resistant utilities shared by the operators
``sources``    readers and writers for tables, table bundles and Excel workbooks
``plans``      batch jobs that run operators and save their results
``streaming``  the checks and repairs as Structured Streaming jobs
``queries``    predefined reports over a directory of school tables
"""

__version__ = "0.1.0"
