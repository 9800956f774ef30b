"""Sessions, file access and scratch space: what every job needs from its surroundings."""
