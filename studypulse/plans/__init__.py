"""Stages of the progress report pipeline: enrollments, extracts, cohort, metrics, report and routing."""
