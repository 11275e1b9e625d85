"""End-to-end jobs over a folder of Parquet tables.

Every job takes ``(spark, data_dir)`` plus optional settings, reads the tables it
needs from ``data_dir`` and returns a DataFrame. Jobs that write tables put them in
``out_dir`` when given, else in a fresh folder under the session's checkpoint root.
"""
