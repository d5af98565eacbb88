"""Domain jobs: each is a function of source DataFrames returning target DataFrames."""
