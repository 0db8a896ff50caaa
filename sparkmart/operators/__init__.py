"""DataFrame-to-DataFrame operators: validity split, cleaning, marts, checks."""
