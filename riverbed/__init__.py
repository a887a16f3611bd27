"""riverbed: batch and streaming analytics jobs written as Spark DataFrame functions.

The package is organised by role:

* ``sources``   – readers that turn raw feeds, CSV lines, databases and topics into typed rows
* ``functions`` – column expressions (field splitting, tokenizing, record rendering)
* ``operators`` – reusable DataFrame-to-DataFrame operators (ordered scans, best row per
  group, lookups, layout, windows, changelogs)
* ``sinks``     – text files, database tables and key-value hashes
* ``streaming`` – Structured Streaming jobs that survive restarts
* ``plans``     – the named jobs, each a function ``(spark, data_dir) -> DataFrame``
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
