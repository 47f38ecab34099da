"""Writers of the text outputs: key/value lines, pair lines, KML files, tables."""
