"""The ten standard reports, each with a fixed sort order, and the job that publishes them all."""
