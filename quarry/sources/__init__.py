"""Table schemas, raw-text readers, file-format round trips and the latest-row merge table."""
