"""Storage layer: the warehouse, tables that are updated in place, and scratch space."""
