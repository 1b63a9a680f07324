"""DataFrame -> DataFrame transforms and table sinks."""
