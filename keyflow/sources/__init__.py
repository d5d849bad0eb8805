"""Connectors: topic dumps, feed parsers, Avro files, catalogs and sinks."""
