"""The jobs, each ``(spark, tables_dir) -> DataFrame``, grouped by the table they are about."""
