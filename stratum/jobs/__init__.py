"""Entry points: one function of ``(spark, data_dir)`` per named job over a folder of input tables."""
