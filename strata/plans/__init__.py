"""Whole jobs: the retail job's batch steps, its event-log reports and the end-to-end run,
each as a function of a session and the folder holding the input tables."""
