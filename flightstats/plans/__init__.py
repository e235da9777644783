"""Queries over a folder of tables, each ``name(spark, tables_dir) -> DataFrame``, and jobs."""
