"""Job entry points that take storage paths, for use from the CLI or a scheduler task."""
