"""Column functions. All are compositions of built-in expressions, so they run inside generated code."""
