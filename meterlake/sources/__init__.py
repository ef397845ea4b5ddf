"""Data sources and sinks: delivered files, lakehouse tables, exports and the data mart."""
