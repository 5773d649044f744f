"""Send events to the data lake and an external analytics tool, and reconcile the two."""
