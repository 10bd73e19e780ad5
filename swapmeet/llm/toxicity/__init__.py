"""Scores toxicity with a weighted finite-state grammar of clauses, tuned on labelled documents."""
