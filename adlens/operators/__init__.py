"""Table operators: funnel measures, labels, device ids, tags, the identity
graph and location enrichment."""
