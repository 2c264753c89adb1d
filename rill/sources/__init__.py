"""Sources: recorded tables, line streams, person files, message logs and rate rows."""
