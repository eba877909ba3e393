"""A star-schema warehouse for a plant-care app, built with PySpark."""
