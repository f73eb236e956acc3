"""Generic DataFrame operators: reshaping, keys, dimensions, facts, checks
and sketches. They take column names as parameters and know nothing about
the shop's feeds except where a docstring says so."""
