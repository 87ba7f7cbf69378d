"""Jobs that combine operators over stored tables: batch queries, refreshes and loads."""
