"""Sources and sinks: table loading, landed catalog documents, and table writers."""
