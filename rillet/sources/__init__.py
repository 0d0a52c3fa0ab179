"""Sources: topic records read from landed tables or live topics."""
