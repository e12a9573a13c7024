"""End-to-end jobs. Each takes ``(spark, data_dir, ...)``, reads the raw tables from
``data_dir`` and returns a DataFrame; jobs that must leave files behind write them to
an explicit folder, or to a fresh folder under ``spark.checkpoint.dir``."""
