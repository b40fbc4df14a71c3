"""Boundary-case tests that run jobs on small inputs and check hand-calculated results."""
