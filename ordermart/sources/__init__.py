"""Sources and sinks: landed tables, CSV landing folders, load ledger."""
