"""DataFrame transformations for cleaning, profiling, sampling and evaluating flows."""
