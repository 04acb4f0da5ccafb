"""DataFrame-to-DataFrame building blocks. Nothing here starts a Spark job."""
