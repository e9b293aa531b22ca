"""DataFrame transformations. Operators return a DataFrame and do not publish any output."""
