"""Data quality checks for the inputs, the gazetteer and the built warehouse."""
