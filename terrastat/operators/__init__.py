"""Table operators: DataFrame in, DataFrame out, composed by the jobs in ``plans``."""
