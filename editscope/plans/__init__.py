"""Composed plans: the whole history build and the jobs run over a data folder."""
