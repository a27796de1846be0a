"""DataFrame-in, DataFrame-out steps of the keyword jobs."""
