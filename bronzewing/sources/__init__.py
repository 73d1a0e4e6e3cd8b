"""Inputs: the landing log of monthly files and the extract lines they carry."""
