"""Declared schemas, readers, validating loaders and sinks."""
