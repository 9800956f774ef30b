"""Read-only business reports over sales rows and the star schema."""
