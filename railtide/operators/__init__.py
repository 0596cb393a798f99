"""DataFrame transformations. Dates and times are always passed in as arguments."""
