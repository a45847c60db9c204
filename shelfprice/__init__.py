"""Markdown pricing for perishable stock, on Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame
transformations, ``sources`` reads and writes tables, ``streaming`` updates tables incrementally,
and ``plans`` composes these into jobs that run on an input directory.
"""

__version__ = "0.3.0"
