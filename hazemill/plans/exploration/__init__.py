"""Tables for the exploration charts and dashboards."""
