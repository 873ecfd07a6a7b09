"""DataFrame-to-DataFrame operators: cleaning, dimensions, checks, conforming, ids, enrichment."""
