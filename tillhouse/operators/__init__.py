"""DataFrame transformations for cleaning, merging, validation and profiling."""
