"""Structured Streaming jobs that survive stops and restarts.

Two mechanisms are used:

* Spark's own stateful operators (streaming aggregation, watermarked windows) with the
  file sink or ``foreachBatch``; Spark keeps their state and the read position in the
  checkpoint.
* ``foreachBatch`` jobs whose per-key state is a *versioned table* on shared storage
  (:class:`riverbed.streaming.state.VersionedTable`): micro-batch ``k`` reads version
  ``k - 1``, writes its output under ``batch=k`` and then version ``k``. A batch that is
  replayed after a crash reads the same version and overwrites the same files, so output
  is written once per batch id. These jobs reuse the batch operators (blocked running
  scans), so a hot key inside a micro-batch is not funnelled into one task either.
"""
