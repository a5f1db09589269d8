"""DataFrame-to-DataFrame building blocks: rules, drift, codes, profiles, reports."""
