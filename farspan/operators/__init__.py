"""DataFrame-in, DataFrame-out operators on labelled records and point sets."""
