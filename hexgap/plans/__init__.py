"""Jobs over a folder of named Parquet tables.

Every public function takes ``(spark, data_dir)``, reads the tables it needs
from ``<data_dir>/<table>.parquet``, composes operators and returns a lazy
DataFrame (jobs that must write first write, then return what they wrote).
"""
