"""Sources and sinks: staged sheets, exported CSV files and workbooks, tables, JDBC."""
