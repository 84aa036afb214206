"""Input readers, table storage and materialization of intermediate results."""
