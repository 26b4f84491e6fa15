"""DataFrame operators: parsing, features, models, metrics."""
