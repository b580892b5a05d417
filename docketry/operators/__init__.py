"""DataFrame transformations: parsing, splitting, extraction, flattening, and skew-safe building blocks."""
