"""Transformations that build the rating report. Every step is lazy, so the whole report is one Spark plan."""
