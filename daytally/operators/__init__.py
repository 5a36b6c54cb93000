"""DataFrame transformations: normalisation, exclusions, aggregation and reports."""
