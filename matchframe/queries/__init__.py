"""Entry points for every job and report, each taking ``(spark, data_dir)`` for a directory of Parquet input tables.

Jobs that write output use a new directory under ``spark.checkpoint.dir`` and return the stored data.
Queries expressible in plain SQL have an equivalent in ``sql/<name>.sql``, which ``plain_sql`` assembles.
"""
