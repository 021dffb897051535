"""DataFrame transformations. They take DataFrames as arguments and are independent of input and output paths."""
