"""Warehouse jobs and reports.

Every query function takes ``(spark, tables_dir, ...)``, reads the feed tables
it needs from ``tables_dir`` and returns a DataFrame. The layer functions
(``extract``, ``transform``, ``dimensions``, ``facts``) also expose the pure
``DataFrame -> DataFrame`` steps they are built from.
"""
