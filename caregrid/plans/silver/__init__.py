"""The bronze and silver layers: cleaning, key generation, merging and publishing for the directory."""
