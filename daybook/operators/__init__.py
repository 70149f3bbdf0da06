"""DataFrame-in, DataFrame-out operators over samples, series and points."""
