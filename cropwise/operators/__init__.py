"""DataFrame-to-DataFrame operators: cleaning, statistics, rankings and profiles."""
