"""Sources and sinks: tables, topic folders, JDBC readers and Avro files."""
