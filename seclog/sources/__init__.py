"""Sources and sinks: stage folders, JSON documents, tables, layers and synthetic events."""
