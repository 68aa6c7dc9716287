"""Statistical models for the causes and timing of temperature excursions."""
