"""DataFrame transformations: profiling, cleaning, indexing, splitting and scoring."""
