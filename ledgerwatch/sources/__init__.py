"""Sources: delivered files, the bank's source-table pulls, the session's work folder."""
