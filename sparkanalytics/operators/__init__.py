"""DataFrame-in, DataFrame-out operators; chain them with ``DataFrame.transform``."""
