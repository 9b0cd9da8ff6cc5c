"""Predefined jobs that run on a folder of input tables.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. A job that writes also
takes ``out_dir``, a ``VersionedFolder`` to which it commits its tables; the default is a new folder
under ``spark.checkpoint.dir``. Jobs are idempotent: inputs are never modified and generated ids are
deterministic, so rerunning a completed or interrupted job publishes the same tables.

``data_dir`` may be a list of folders, including the ``out_dir`` of earlier jobs: see ``Tables``.

``sql/`` contains equivalent DuckDB queries for the jobs with a fixed result.
"""
