"""DataFrame-to-DataFrame transformations. Writing output is left to jobs."""
