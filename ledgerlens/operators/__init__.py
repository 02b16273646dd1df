"""DataFrame operators of the audit, repair, routing, reporting and journal jobs."""
