"""Fixed-schema sources and sinks."""
