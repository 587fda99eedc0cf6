"""DataFrame-to-DataFrame operators: numbering, fragment layouts, lookups,
audits, rule checks, rating analytics, search, splits and evaluation."""
