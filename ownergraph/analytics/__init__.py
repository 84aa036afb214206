"""Reports for investigators on companies, officers and their networks."""
