"""Table maintenance jobs: apply change logs, build history and refresh derived columns."""
