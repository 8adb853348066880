"""Table-to-table computations of the warehouse, one module per subject area."""
