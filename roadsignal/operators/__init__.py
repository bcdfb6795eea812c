"""DataFrame transformations for cleaning, profiling, sampling and evaluation."""
