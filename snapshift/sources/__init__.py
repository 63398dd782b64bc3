"""Reading feeds and earlier outputs; writing a run's outputs."""
