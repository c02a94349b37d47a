"""Business reports over the star schema."""
