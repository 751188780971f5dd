"""Jobs wired to a folder of tables.

Each job takes ``(spark, source_dir)``, reads the tables it needs from
``source_dir`` and returns its result as a DataFrame.  Beside each job is
the DuckDB SQL stating what it returns, used by the tests as an
independent oracle.
"""
