"""Output sinks: files, SQL tables, keyed tables and message senders."""
