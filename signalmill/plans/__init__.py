"""Prebuilt jobs, one package per domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist tables, models or reports also take
``output_dir``; see :class:`signalmill.sources.workspace.Workspace` for how they resume. Where a job can be expressed
in SQL, a ``.sql`` file of the same name is kept alongside it and the tests compare the two results.
"""
