"""DataFrame-to-DataFrame operators: conform, enrich, filter, aggregate, history, changes."""
