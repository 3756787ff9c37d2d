"""Data quality checks on the source tables that explain short, incomplete or incorrect histories."""
