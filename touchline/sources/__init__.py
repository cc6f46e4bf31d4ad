"""Sources and sinks: table folders, CSV files, the match topic, the keyed
match table, the append-only match log and exports."""
