"""Plans: the ordered builds and jobs that compose the operators."""
