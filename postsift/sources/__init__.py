"""Reading landed data and writing copies of it (files, CSV, streams)."""
