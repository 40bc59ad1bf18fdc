"""DataFrame -> DataFrame operators: validation, features, indicators, model, scoring, state."""
