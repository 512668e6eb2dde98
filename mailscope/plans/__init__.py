"""Query plans over a folder of stored tables.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds one
Parquet table per name (``mail_topic.parquet``, ``mail_index.parquet`` ...),
and returns the result DataFrame without running it.
"""
