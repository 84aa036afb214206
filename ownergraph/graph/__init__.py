"""Graph algorithms over edge DataFrames with the columns ``src`` and ``dst``."""
