"""Sources and sinks: the message log, the lake zones, the rule table, CSV export."""
