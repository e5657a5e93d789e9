"""Sources and sinks: stored tables, landed feed pages, the live feed and relational databases."""
