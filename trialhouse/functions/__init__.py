"""Column-level functions: business rules and the Silver conform step."""
