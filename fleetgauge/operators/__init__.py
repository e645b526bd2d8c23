"""Analytics implemented as DataFrame transformations. They read no input files and write no results."""
