"""DataFrame-to-DataFrame operators of the connection quality jobs."""
