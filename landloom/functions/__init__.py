"""Column expressions for areas, labels, year columns, CSV text and the cell grid."""
