"""Build, load and audit the taxonomy and address staging tables."""
