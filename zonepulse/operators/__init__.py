"""DataFrame transformations that neither read input paths nor publish tables."""
