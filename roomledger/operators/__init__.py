"""DataFrame-to-DataFrame transformations, independent of stores, paths and streams."""
