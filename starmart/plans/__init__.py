"""Multi-step jobs: clean the staging rows, build and store the star, refresh it from the feed."""
