"""Table sources and sinks: declared-schema reads, append-only page tables and
versioned snapshot tables."""
