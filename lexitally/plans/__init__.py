"""Whole jobs over a folder of tables (``<folder>/<name>.parquet``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that write or stream
also take an output or work folder. The modules group jobs by input: text files, the
built-in text, topics, live feeds and the generator.
"""
