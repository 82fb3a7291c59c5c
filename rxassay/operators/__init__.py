"""DataFrame operators. They take DataFrames as input and are independent of storage locations."""
