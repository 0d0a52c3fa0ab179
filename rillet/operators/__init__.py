"""Table-level operators: DataFrame in, DataFrame out, batch or streaming."""
