"""Ready-to-run jobs over the tables of a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame``: it reads the
tables it needs from ``data_dir`` with their declared schemas and returns
its result. Jobs that write tables (snapshots, changelogs, outboxes) write
them under the session's shared checkpoint folder and return what they
wrote, read back.
"""
