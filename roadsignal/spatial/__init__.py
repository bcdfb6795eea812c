"""Exact neighbour searches and density clustering over points in metres."""
