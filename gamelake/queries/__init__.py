"""Predefined jobs that run on a directory of input tables, with one package per subject area.

Every public function in these packages takes ``(spark, data_dir)`` and returns a DataFrame. Jobs
that write tables use a new directory under ``spark.checkpoint.dir`` and read the result back. To
choose the output path, call the underlying function in ``gamelake.plans`` or ``gamelake.streaming``
directly. Most jobs have an accompanying ``.sql`` file with the equivalent query in plain SQL.
"""
