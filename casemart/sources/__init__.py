"""Sources and sinks: raw notification tables, delimited files and the warehouse store."""
