"""Sources and sinks: declared-schema readers, parsers with quarantine,
file, topic, JDBC and catalog writers."""
