"""Per-tournament CSV datasets that back the player pages, and the player profiles derived from them."""
