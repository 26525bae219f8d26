"""DataFrame-to-DataFrame transforms: cleaning, lookup, reports, analytics."""
