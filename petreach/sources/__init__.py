"""Sources and sinks: typed table readers, the warehouse reader and the writers."""
