"""Sources and sinks: raw tables, landing files, CSV, workbooks and stored tables."""
