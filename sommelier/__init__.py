"""Sommelier: serve machine-learning models over tables and streams with Spark.

Records and model updates arrive as tables or message streams. Sommelier
decodes both, sets malformed messages aside, admits the models that load,
pairs every record with the newest admitted model for its routing key and
scores it. Model history, metadata and serving statistics are ordinary
DataFrames, so they can be joined, aggregated and written like any table.

Modules:

- ``sources``: message topics, record files, model-file listings and sinks.
- ``functions``: the protobuf wire codec, the PMML reader and the scorers
  (Spark Column form and NumPy batch form).
- ``operators``: decoding, admission, the model catalogue, the as-of join,
  scoring, statistics and the model lifecycle.
- ``plans``: end-to-end batch jobs built from the operators.
- ``streaming``: the keyed and broadcast serving jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
