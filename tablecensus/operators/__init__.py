"""DataFrame operators: schema description, profiling, column statistics,
table contracts, synthetic generators, and analyses of column listings and
staged catalog history."""
