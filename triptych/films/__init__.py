"""Film catalogue: raw dumps, curated tables, and reports on genres, ratings and collaborations."""
