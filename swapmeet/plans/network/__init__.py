"""Graph analysis and abuse detection for users linked by trades, reviews or contact details."""
