"""Table schemas, readers and writers, and validation of uploaded CSV lines."""
