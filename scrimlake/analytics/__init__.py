"""Reports on champions, players, teams and tournaments."""
