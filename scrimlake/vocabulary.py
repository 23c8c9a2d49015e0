"""Names used by the statistics site: sides, roles, and the metrics on its list pages."""

TEAM_SIDES = ("blue", "red")
ROLES = ("Top", "Jungle", "Mid", "ADC", "Support")
SIDES_PER_GAME = len(TEAM_SIDES)
LINES_PER_SIDE = len(ROLES)
LINES_PER_GAME = SIDES_PER_GAME * LINES_PER_SIDE
BANS_PER_SIDE = 5

# Player list metrics and their data types, in the page's column order.
PLAYER_METRICS = {
    "games": "int",
    "winrate": "double",
    "kda": "double",
    "avg_kills": "double",
    "avg_deaths": "double",
    "avg_assists": "double",
    "csm": "double",
    "gpm": "double",
    "kp": "double",
    "dmg_pct": "double",
    "dpm": "double",
    "vspm": "double",
    "wpm": "double",
    "wcpm": "double",
    "vwpm": "double",
    "gd15": "double",
    "csd15": "double",
    "xpd15": "double",
    "fb_pct": "double",
    "fb_victim_pct": "double",
    "penta_kills": "int",
    "solo_kills": "int",
}

# The fields of an archived player record.
PLAYER_RECORD_FIELDS = ("name", "link", "country", *PLAYER_METRICS, "season", "split")

# The eight metrics that make up a player's profile.
PROFILE_METRICS = ("kda", "csm", "gpm", "kp", "dpm", "gd15", "csd15", "fb_pct")

# Team list metrics and their data types, in the page's column order.
TEAM_METRICS = {
    "games": "int",
    "winrate": "double",
    "kda": "double",
    "gpm": "int",
    "gdm": "int",
    "game_duration": "int",
    "kills_per_game": "double",
    "deaths_per_game": "double",
    "towers_killed": "double",
    "towers_lost": "double",
    "fb_pct": "double",
    "ft_pct": "double",
    "fos_pct": "double",
    "drags_per_game": "double",
    "drag_pct": "double",
    "vg_per_game": "double",
    "herald_pct": "double",
    "atak_pct": "double",
    "avg_drags15": "double",
    "td_at15": "double",
    "gd_at15": "double",
    "plates_per_game": "double",
    "baron_per_game": "double",
    "baron_pct": "double",
    "cspm": "double",
    "dpm": "double",
    "wpm": "double",
    "vision_wards_pm": "double",
    "wards_cleared_pm": "double",
}

# The metrics of a player line (one player's stats in one game). All are integers.
KDA_COLUMNS = ("kills", "deaths", "assists")
LINE_METRICS = (
    *KDA_COLUMNS,
    "cs",
    "gold_earned",
    "damage_dealt",
    "wards_placed",
    "wards_killed",
    "vision_score",
)
