"""Table operators: projections, filters, ordering, unions, summaries and HTML extraction."""
