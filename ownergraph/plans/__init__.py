"""Jobs that build and maintain the address and edge tables."""
