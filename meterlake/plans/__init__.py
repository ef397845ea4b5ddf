"""Jobs that read and write the lakehouse. Every job is safe to rerun after an interruption."""
