"""DataFrame -> DataFrame operators over stock tables."""
