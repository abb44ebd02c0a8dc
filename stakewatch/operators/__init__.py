"""DataFrame transformations and the merge operations that keep stored tables up to date."""
