"""Input tables, configuration, statement file formats and stored tables."""
