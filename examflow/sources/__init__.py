"""Sources and sinks: extract tables, raw landing, exports and layouts."""
