"""Sources and sinks: landed tables, topics, response files, JSON Lines, documents, console."""
