"""DataFrame transformations, from cleaning match results to assigning release tiers."""
