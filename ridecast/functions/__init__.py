"""Column expressions: calendar fields, target transforms, labels, CSV fields and error metrics."""
