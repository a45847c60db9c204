"""Spark jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is the input directory (see ``sources.inputs.Inputs``). Jobs that persist tables also
take ``output_dir``, which should be the same on every run. If it is omitted, they write to a new
directory under ``spark.checkpoint.dir``. Jobs that read another job's tables also take
``tables_dir`` (see the ``upstream`` module). Each module lists its jobs in ``__all__``.

Most modules have a companion ``_sql`` module that defines the same results in plain DuckDB SQL.
The jobs never use it; it is the readable reference implementation that the tests compare against.
"""
