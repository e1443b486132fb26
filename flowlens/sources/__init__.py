"""Table readers, capture-line parsing and sinks."""
