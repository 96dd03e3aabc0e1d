"""Sources and sinks: staged logs, raw gateway records, partitioned tables
and the catalog."""
