"""Batch entry points that apply the plans to stored tables.

A *job* is called as ``job(spark, source, target=None, settings=DEFAULTS)``. It reads the input tables in
the ``source`` directory, writes its tables under ``target`` and returns its main result. The target defaults
to a new subdirectory of the cluster's shared checkpoint directory. Read-only jobs have no ``target`` parameter.

A *step* operates on a ``Warehouse`` populated by upstream steps, so a scheduler can run it as a separate task.
"""
