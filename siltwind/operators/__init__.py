"""DataFrame transformations: cleaning, rollups, joins and statistics."""
