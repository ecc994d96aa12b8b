"""The jobs and reports, each a function of ``(spark, data_dir)`` returning a
DataFrame, with reference SQL next to the reports it describes."""
