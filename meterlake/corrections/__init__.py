"""Jobs that apply late-arriving rows, reissued files and zone lookup updates to existing tables."""
