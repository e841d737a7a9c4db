"""Expression builders and Arrow helpers shared by the operators."""
