"""DataFrame-to-DataFrame operators over raw trips and trip facts."""
