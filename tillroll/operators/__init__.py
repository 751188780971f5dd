"""DataFrame -> DataFrame operators over sales tables."""
