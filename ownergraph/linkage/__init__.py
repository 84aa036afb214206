"""Record linkage for parties and addresses, within and across sources."""
