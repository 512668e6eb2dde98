"""mailscope: email threat analytics on Spark.

Batch and streaming jobs that decode landed mail records, derive model
features, train and score phishing classifiers, analyse the links found in
message bodies against captured HTTP and TLS observations, and apply search,
trend, privacy and retention rules to the stored predictions.

Every job is a function from DataFrames to a DataFrame built from Spark SQL
built-in expressions, joins, aggregations and Spark ML stages, so Catalyst
plans and distributes the work.
"""

__all__ = ["session"]
