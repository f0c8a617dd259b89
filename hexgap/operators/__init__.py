"""Pure DataFrame transforms of the study."""
