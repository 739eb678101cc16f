"""Ready-to-run jobs over a folder of catalogue tables."""
