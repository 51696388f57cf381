"""Java kernels for the inner loops of forests and boosting, which Spark applies to groups of rows."""
