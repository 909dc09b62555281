"""DataFrame transformations for dashboards and audits."""
