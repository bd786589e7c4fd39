"""Storage layer: output directory layout, batch tables and scratch space."""
