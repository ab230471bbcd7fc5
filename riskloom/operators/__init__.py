"""DataFrame-to-DataFrame transformations. Operators take no file paths and write no output."""
