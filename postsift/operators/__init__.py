"""DataFrame operators: normalisation, de-duplication, star joins, graphs."""
