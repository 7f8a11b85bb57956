"""Queries over decoded feeds: the questions the service answers and the analyses around them."""
