"""Reports built on the operators, also implemented as DataFrame transformations."""
