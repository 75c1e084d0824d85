"""Typed reads of the wholesaler tables and the request log, plus sinks."""
