"""Sources and sinks: tables, the message topic, CSV files and snapshot tables."""
