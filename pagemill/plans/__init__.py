"""End-to-end jobs composed from the operators: crawl ingest, term index refresh and
embedding training."""
