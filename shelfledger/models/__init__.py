"""Models trained on the event log. Each job saves a new model version along with a report."""
