"""Graph and text analytics that take DataFrames and return DataFrames."""
