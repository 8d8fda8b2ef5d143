"""Solvers that fit model weights, either in iterative passes over a table or per group."""
