"""DataFrame operators: projections, aggregates, reports, incremental
selection, keyed writes and table rules."""
