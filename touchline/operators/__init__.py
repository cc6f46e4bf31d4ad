"""DataFrame-to-DataFrame transforms: the jobs' building blocks."""
