"""Reports and queries composed from the operators."""
