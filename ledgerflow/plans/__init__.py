"""Composite plans: the shared monthly frame, reports, dashboards and jobs."""
