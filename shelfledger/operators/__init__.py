"""DataFrame-to-DataFrame transformations, independent of storage paths, which jobs and plans supply."""
