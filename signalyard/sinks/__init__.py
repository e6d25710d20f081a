"""Export flat tables to the logging and monitoring services: map, validate, batch, send and record receipts."""
