"""Views for dashboards and notifiers: per-ticker charts, daily market summaries and the alert log."""
