"""Provider relationships: practice sites, practice networks and referral paths."""
