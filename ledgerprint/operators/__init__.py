"""DataFrame-to-DataFrame operators of the statement engine."""
