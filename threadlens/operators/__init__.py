"""DataFrame -> DataFrame building blocks; no session or I/O of their own."""
