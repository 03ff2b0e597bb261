"""DataFrame-to-DataFrame operators of the crawl, term index and embedding jobs."""
