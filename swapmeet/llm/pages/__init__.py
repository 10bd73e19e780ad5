"""Extracts the main text of web pages by comparing the pages of each site."""
