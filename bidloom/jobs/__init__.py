"""Ready-to-run jobs over a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``; if omitted, tables are written to scratch space that lasts until the application ends.
"""
