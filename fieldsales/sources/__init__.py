"""Schemas, typed table loading, loaders and report sinks."""
