"""Sources and sinks: the stage listing and lines, load-once trip loading, declared-schema
readers, feed flattening, and table, day-clustered and monthly JSON writers."""
