"""meterline: Spark-native operators and jobs for keyed device telemetry carried on message topics.

A topic is a table with the columns a message consumer sees (topic, kafka_partition, kafka_offset, kafka_ts,
msg_key, msg_value, headers). The package decodes such topics strictly (JSON and registry-framed Avro), routes
bad messages to dead letters, and runs the keyed, windowed and stateful operators of the plant-telemetry jobs as
DataFrame plans, for batch backfills and Structured Streaming alike.

Subpackages:
    sources     reading topics, replay from offsets or time, the schema registry
    functions   column-level codecs: strict JSON, JSON writing, Avro framing
    operators   DataFrame -> DataFrame operators (transforms, windows, keyed sequences, enrichment, metrics, storage)
    streaming   stateful stream forms of the keyed operators and the job runner
    plans       the reports and jobs, each a function of (spark, tables_dir)
"""

__version__ = "0.1.0"
