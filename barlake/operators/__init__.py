"""DataFrame -> DataFrame building blocks; no I/O happens here."""
